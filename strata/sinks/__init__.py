"""Writing results: versioned publishing and file layout jobs."""
