"""Multi-step pipelines that write outputs: the batch run, the profiler and incremental updates."""
