"""Sources and sinks: table loading, saved warehouse responses, snapshots,
per-campaign exports, the audit ledger and the run-metrics log."""
