"""Dashboard extracts, pipelines and the runnable jobs of the library."""
