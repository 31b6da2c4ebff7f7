"""Reports on lead and application conversion, and on applicant identity."""
