"""Lazy, composable DataFrame operators over the shop tables."""
