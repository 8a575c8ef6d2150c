"""End-to-end pipelines that orchestrate loads, maintenance and reports."""
