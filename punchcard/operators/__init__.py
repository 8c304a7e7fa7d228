"""Composable attendance operators; each takes and returns DataFrames."""
