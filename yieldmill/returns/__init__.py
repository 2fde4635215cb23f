"""The return job: fund eligibility, period boundaries, return calculation and publishing."""
