"""Jobs that modify the database.

Each job reads a source without modifying it and commits to a warehouse at ``output``: the changed tables, the job's
outcomes, and any rejected rows, which go to the ``quarantine`` table. Tables written to that warehouse by earlier jobs
take precedence over the source's, so jobs can be chained. Reruns are incremental and process only new input.
"""
