"""Entry points that run the streaming jobs on stored tables."""
