"""A landing directory for ZIP files, where file names may be reused."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.labels import INCOMING
from bomlens.schemas import ARCHIVES_SCHEMA, TEXT, schema_of
from bomlens.sources import filesystem
from bomlens.sources.archives import ZIP_PATTERN, as_archives
from bomlens.sources.files import read_files
from bomlens.streaming.inbox import Inbox, StreamJob

_UPLOADS_SCHEMA = schema_of(
    **{field.name: field.dataType for field in ARCHIVES_SCHEMA}, upload_id=TEXT
)


class ZipInbox:
    """Streams ZIP files from a landing directory to a job, without modifying the directory.

    Spark's file source reads each path once, and a new upload may overwrite a file before a stopped job can
    reprocess it. Uploads are therefore staged in a spool under the job's own directory, which the job streams
    from. An upload is identified by path, modification time and size, so a rewritten file is a new upload even
    if its content is identical. Move files into the directory only after they are fully written.
    """

    def __init__(self, folder: str, job: StreamJob) -> None:
        filesystem.require_exists(job.spark, folder)
        self.folder = folder
        self.job = job
        self._spool = Inbox(job.spark, f"{job.path}/spool", _UPLOADS_SCHEMA)
        filesystem.make_folder(job.spark, self._spool.path)

    def collect(self) -> None:
        """Stage pending uploads as the next delivery. Deliveries and uploads are numbered from 1 in arrival order."""
        spark = self.job.spark
        staged_df = self._spool.read()
        files = {
            file.upload_id: file
            for file in filesystem.list_files(spark, self.folder, ZIP_PATTERN)
        }
        listed_df = spark.createDataFrame(
            [(upload_id,) for upload_id in files], "upload_id string"
        )
        pending = [
            files[upload_id]
            for (upload_id,) in listed_df.join(
                staged_df, "upload_id", "left_anti"
            ).collect()
        ]
        if pending:
            last_batch_seq, upload_count = staged_df.agg(
                F.max("batch_seq"), F.count("*")
            ).first()
            files_df = read_files(
                spark,
                sorted(pending, key=lambda file: (file.modified, file.path)),
                upload_count + 1,
            )
            self._spool.post(as_archives(files_df, (last_batch_seq or 0) + 1, INCOMING))

    def uploads(self) -> DataFrame:
        """Return the `archive_id`, `batch_seq` and `archive_path` of each staged upload."""
        return self._spool.read().select("archive_id", "batch_seq", "archive_path")

    def catch_up(self) -> None:
        """Stage pending uploads, then run the job on all unprocessed uploads."""
        self.collect()
        self.job.catch_up(self._spool.stream())

    def follow(self, interval_seconds: float) -> None:
        """Poll for uploads and process them until interrupted, sleeping between polls."""
        while True:
            self.catch_up()
            time.sleep(interval_seconds)
