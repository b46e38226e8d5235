"""Settings for reading and writing an S3-compatible object store through s3a.

Values are passed in by the caller (from a secrets manager or the
environment of the job); nothing is read here. TLS stays on unless the
caller turns it off explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ObjectStore:
    endpoint: str
    access_key: str
    secret_key: str
    port: int | None = None
    path_style: bool = True
    tls: bool = True

    def settings(self) -> dict[str, str]:
        """``spark.hadoop.fs.s3a.*`` options for a session builder."""
        host = self.endpoint if self.port is None else f"{self.endpoint}:{self.port}"
        return {
            "spark.hadoop.fs.s3a.endpoint": host,
            "spark.hadoop.fs.s3a.access.key": self.access_key,
            "spark.hadoop.fs.s3a.secret.key": self.secret_key,
            "spark.hadoop.fs.s3a.path.style.access": str(self.path_style).lower(),
            "spark.hadoop.fs.s3a.connection.ssl.enabled": str(self.tls).lower(),
            "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        }

    def apply(self, builder):
        """Adds the settings to a ``SparkSession.Builder`` and returns it."""
        for key, value in self.settings().items():
            builder = builder.config(key, value)
        return builder


def bucket_path(bucket: str, *parts: str) -> str:
    """``s3a://bucket/part/...`` for an input or output location."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"s3a://{bucket.strip('/')}/{tail}" if tail else f"s3a://{bucket.strip('/')}"
