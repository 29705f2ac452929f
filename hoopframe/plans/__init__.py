"""Load pipelines, reports and analyses over the box-score tables."""
