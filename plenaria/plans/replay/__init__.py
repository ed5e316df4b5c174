"""Replay the full request log, producing exactly the same result as applying its requests sequentially.

The log is not processed serially. Each entity type can be blocked only by certain others, so requests are resolved in
dependency layers, and each layer is partitioned by key:

1. Participants and organizers, which nothing can block (:mod:`.layers`).
2. Committees and coordinators, which are unblocked once the people blocking them are deleted.
3. Sessions and conferences, which depend on each other.
4. Venues, bookings and budgets (:mod:`.bookings`).
5. The remaining inserts, and hostings (:mod:`.inserts`).

Each layer passes downstream the ``seq`` at which each row is deleted, which is when it stops blocking its parent.
Rows are tracked across key changes by their *origin*, the id they had before the batch (:mod:`.identity`).
"""
