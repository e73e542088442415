"""Market basket analysis and customer identity resolution."""
