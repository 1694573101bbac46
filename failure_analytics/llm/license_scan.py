"""Licence notices in texts, found through their rarest words.

Each licence has one or more notices, and each notice has key phrases that must
all stand in a text. The index lists every key phrase under its two rarest words
with their positions in the phrase. How rare a word is follows from the number of
texts that hold it. In a text, only the places of such words are looked up. Where
the two places lie as far apart as in the phrase, the whole phrase is verified. A
text that holds a phrase holds its rarest words, so none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


@dataclass(frozen=True)
class Notice:
    """A licence's label, the words of a notice, and the phrases in it that a text must hold."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices in common use, as their licences word them.
NOTICES = (
    Notice("cc-by", "licensed under cc by 4 0", ("cc by",)),
    Notice("gpl", "licensed under the gnu general public license", ("general public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", ("attribution sharealike",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", ("attribution noncommercial",)),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", ("waived all copyright and related or neighboring rights",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation",
        ("this program is free software", "under the terms of the gnu general public license"),
    ),
    Notice("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    Notice("agpl", "licensed under the gnu affero general public license", ("gnu affero general public license",)),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "provided that the following conditions are met"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify and or distribute this software for any purpose with or without fee",),
    ),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software released into the public domain",)),
)


class PhraseIndex:
    """Phrases by their two rarest words, each with its position in the phrase."""

    def __init__(self, phrases: set[tuple[bytes, ...]], holding: dict[bytes, int]):
        self.anchors = {}
        self.listed: dict[bytes, list[tuple[bytes, ...]]] = {}
        for phrase in sorted(phrases):
            first, second = (sorted(range(len(phrase)), key=lambda i: (holding.get(phrase[i], 0), i)) * 2)[:2]
            self.anchors[phrase] = first, second
            self.listed.setdefault(phrase[first], []).append(phrase)
        self.rare = {phrase[at] for phrase, places in self.anchors.items() for at in places}

    def find(self, text: list[bytes]) -> dict[tuple[bytes, ...], list[int]]:
        """Where each phrase starts that the text holds."""
        if self.rare.isdisjoint(text):
            return {}
        places: dict[bytes, list[int]] = {}
        for at, word in enumerate(text):
            if word in self.rare:
                places.setdefault(word, []).append(at)
        found = {}
        for word in places.keys() & self.listed.keys():
            for phrase in self.listed[word]:
                first, second = self.anchors[phrase]
                starts = {at - first for at in places[word]}.intersection(at - second for at in places.get(phrase[second], ()))
                starts = sorted(s for s in starts if s >= 0 and tuple(text[s : s + len(phrase)]) == phrase)
                if starts:
                    found[phrase] = starts
        return found


def _likeness(text: list[bytes], notice: list[bytes], phrase: tuple[bytes, ...], starts: list[int]) -> float:
    """Largest share of the notice's words that stand in place around one of the phrase's places."""
    before = next(i for i in range(len(notice)) if tuple(notice[i : i + len(phrase)]) == phrase)
    best = 0
    for start in starts:
        first = start - before
        around = text[max(first, 0) : first + len(notice)]
        best = max(best, sum(a == b for a, b in zip(around, notice[max(-first, 0) :])))
        if best == len(notice):
            break
    return best / len(notice)


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, counted: dict[str, str] = BASE_PHRASES) -> DataFrame:
    """Add the licence notices that each whole ``text`` holds.

    ``n_words``; ``n_base``, the places of the ``counted`` phrases, and
    ``first_word`` and ``last_word``, the first and last word where one starts
    (null if none does); ``base_labels``, their labels; ``labels``, with those
    of the notices; ``score``, the largest share of a found notice's words that
    stand in place (0 without a label). Labels are distinct, sorted and joined
    by commas. A null text has no words. Other columns and repeated rows stay;
    columns with the names of results are replaced.
    """
    results = {
        "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double",
    }
    split = lambda phrase: tuple(phrase.encode().split())
    base = {split(phrase): label for phrase, label in counted.items()}
    known = [(n.label, list(split(n.text)), [*map(split, n.key_phrases)]) for n in notices]
    phrases = {*base, *(phrase for _, _, needed in known for phrase in needed)}
    vocabulary = {word for phrase in phrases for word in phrase}

    def hold(batches):
        counts = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column("text"):
                for word in vocabulary.intersection(words(text.as_py())):
                    counts[word] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    holding = docs.select("text").mapInArrow(hold, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    index = PhraseIndex(phrases, {bytes(r["word"]): r["n"] for r in holding.collect()})  # one row for each word of the phrases

    def judge(text: str | None) -> tuple:
        found_words = words(text)
        found = index.find(found_words)
        starts = [start for phrase in base if phrase in found for start in found[phrase]]
        base_labels = {base[phrase] for phrase in base if phrase in found}
        labels, score = set(base_labels), 0.0
        for label, notice, needed in known if found else ():
            if all(phrase in found for phrase in needed):
                labels.add(label)
                score = max(score, *(_likeness(found_words, notice, phrase, found[phrase]) for phrase in needed))
        join = lambda names: ",".join(sorted(names))
        return len(found_words), len(starts), min(starts, default=None), max(starts, default=None), join(base_labels), join(labels), score

    kept = docs.drop(*results)
    names = kept.columns
    schema = kept.withColumns({n: F.lit(None).cast(t) for n, t in results.items()}).schema
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    def scan(batches):
        for batch in batches:
            values = [*zip(*(judge(text.as_py()) for text in batch.column("text")))] or [()] * len(results)
            added = {n: pa.array(v, types[t]) for (n, t), v in zip(results.items(), values)}
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in names} | added)

    return kept.mapInArrow(scan, schema)
