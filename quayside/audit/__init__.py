"""The run ledger and the message log.

A *run* is one load from a source into a destination. It is opened before the load and closed only if
the load succeeds. A source's *checkpoint* is its most recently completed successful run. The next run
starts from that run's upper bound, so a failed run never advances the checkpoint.
"""
