"""Composable DataFrame operators of the monthly report."""
