"""Table-agnostic, multi-step jobs that write to an ``OutputFolder`` and can be rerun after an interruption."""
