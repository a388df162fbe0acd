"""Composable DataFrame transformations used by the cleaning jobs."""
