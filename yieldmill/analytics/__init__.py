"""Performance and risk analytics that compare codes with their peers, benchmarks and own history."""
