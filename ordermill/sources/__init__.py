"""Inputs: the drop zone's landing log and lines, and CSV export files."""
