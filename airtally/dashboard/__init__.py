"""Report storage, filtering, pivoting and export for the dashboard."""
