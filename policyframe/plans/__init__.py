"""Runnable jobs: queries over a book folder, model builds and stored outputs."""
