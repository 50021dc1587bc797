"""Open Hadoop paths through Arrow file systems on executors, using the session's endpoints and credentials."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class ArrowLocation(NamedTuple):
    """A ``pyarrow.fs`` class name, its constructor options and a path. Without a class name, the path is a URI."""

    file_system: str | None
    options: dict[str, Any]
    path: str

    def open(self) -> pa.NativeFile:
        if self.file_system:
            return getattr(pyarrow.fs, self.file_system)(
                **self.options
            ).open_input_file(self.path)
        file_system, path = pyarrow.fs.FileSystem.from_uri(self.path)
        return file_system.open_input_file(path)


def get_storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop settings that :func:`resolve_arrow_location` may need."""
    key_pattern = r"^fs\.(s3a\..*(key|token|endpoint|region)|azure\.account\.key\..*|viewfs\.mounttable\..*\.link\..*)$"
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getValByRegex(key_pattern)
    )


def resolve_arrow_location(url: str, settings: Mapping[str, str]) -> ArrowLocation:
    """Resolve a Hadoop ``url`` to an Arrow location. Without access keys, Arrow uses the host's default credentials."""
    scheme, _, rest = url.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    )
    if scheme in ("s3", "s3a", "s3n"):
        s3_options = {
            option: settings.get(f"fs.s3a.bucket.{authority}.{name}")
            or settings.get(f"fs.s3a.{name}")
            for name, option in _S3_OPTIONS.items()
        }
        return ArrowLocation(
            "S3FileSystem",
            {name: value for name, value in s3_options.items() if value},
            rest[2:],
        )
    if scheme in ("wasb", "wasbs", "abfs", "abfss"):
        container, _, host = authority.partition("@")
        options = {
            "account_name": host.partition(".")[0],
            "account_key": settings.get(f"fs.azure.account.key.{host}"),
        }
        return ArrowLocation("AzureFileSystem", options, f"{container}/{path}")
    if scheme == "viewfs":
        link_prefix = f"fs.viewfs.mounttable.{authority or 'default'}.link."
        mounts = [
            name.removeprefix(link_prefix)
            for name in settings
            if f"{link_prefix}/{path}".startswith(f"{name}/")
        ]
        if mount := max(mounts, key=len, default=None):
            return resolve_arrow_location(
                settings[link_prefix + mount].rstrip("/")
                + f"/{path}".removeprefix(mount),
                settings,
            )
    return ArrowLocation(None, {}, quote(url, safe="/:@"))
