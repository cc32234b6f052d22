"""Multi-stage jobs built from the operators: request outcomes, the user
flow, the scheduled refresh and the resumable incremental merge."""
