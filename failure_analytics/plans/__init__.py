"""Jobs and per-query entry points over a folder of input tables."""

from failure_analytics.plans.inputs import LogTables, checkpoint_root, output_root, run_folder, scratch_folder

__all__ = ["LogTables", "checkpoint_root", "output_root", "run_folder", "scratch_folder"]
