"""The reports and jobs: sales questions, descriptive reports, metrics,
data-quality checks, promotion reports, write jobs and report runners."""
