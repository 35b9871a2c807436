"""Models and jobs that read the feed tables by name and store or expose their results."""
