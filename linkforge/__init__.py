"""linkforge: campaign-audience building and auditing on Spark DataFrames.

Given a run date, the engine resolves a due date from a billing calendar,
selects and cleans the matching account/campaign pairs, saves a replayable
snapshot, exports one account list per campaign, delivers each list through a
caller-supplied handler and records the outcome in a validated audit ledger.
Around that job sit audits over the ledger, the job-runner history, the saved
warehouse responses and the run-metrics log.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark's
public API; ``linkforge.jobs`` binds them to tables stored under a data folder.
"""

__version__ = "0.1.0"
