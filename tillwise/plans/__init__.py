"""End-to-end jobs: marts, refreshes, reports, text statistics and profiles."""
