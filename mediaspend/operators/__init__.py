"""Reusable DataFrame steps that the end-to-end queries compose."""
