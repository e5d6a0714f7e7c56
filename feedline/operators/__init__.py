"""Composable DataFrame transforms: cleaning, change detection, ids, enrichment, analytics."""
