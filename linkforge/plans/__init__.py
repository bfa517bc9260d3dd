"""End-to-end plans: building a run's audience, linking its campaigns,
replaying and resuming runs, and backfilling ranges of run dates."""
