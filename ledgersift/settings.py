"""Parameters shared by every job."""

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Validation and output settings for a run. Previously stored layers are read as they were built.

    Attributes:
        run_date: The last day that the snapshot covers. It is the reference date for all future-date,
            expiry, staleness and age rules, so a rerun on a later day gives the same result.
        output_dir: The directory for output tables. If unset, each job uses a new directory under
            ``spark.checkpoint.dir``.
        role: The reader's role, which determines whether classified columns are masked.
        salt: The secret salt for tokenization and hashing. The default is for demos only.
        files_per_batch: The maximum number of files per streaming micro-batch, which limits the work
            lost on interruption. If unset, the limit is 512 MB per core.
        stream_buckets: The number of hash buckets in a streaming merge target. A micro-batch rewrites
            only the affected buckets.
        keep_latest_copy: Deduplicate to the latest row per key before validation. By default, cleaning
            drops all rows with a duplicate key, since there is no way to tell which is correct.
    """

    run_date: date = date(2026, 7, 6)
    output_dir: str | None = None
    role: str = "account_users"
    salt: str = field(default="demo-salt", repr=False)
    files_per_batch: int | None = None
    keep_latest_copy: bool = False
    stream_buckets: int = 16


DEFAULTS = Settings()
