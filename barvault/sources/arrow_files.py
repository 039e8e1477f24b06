"""Arrow file system access to Spark locations, for writing files with explicit names."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from barvault.location import Location

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class ArrowFolder:
    """A folder URL with the session's storage settings and credentials, serializable for use on executors."""

    url: str
    options: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, folder: Location) -> ArrowFolder:
        """Create an instance from the Hadoop configuration of the folder's Spark session."""
        return cls.configured(folder.qualified, folder.hadoop_settings)

    @classmethod
    def configured(
        cls, url: str, get_settings: Callable[[str], dict[str, str]]
    ) -> ArrowFolder:
        """Create an instance configured for the URL's scheme. ``get_settings`` looks up Hadoop settings by prefix."""
        parsed_url = urlsplit(url)
        if parsed_url.scheme in ("s3", "s3a"):
            s3_conf = get_settings("fs.s3a.") | get_settings(
                f"fs.s3a.bucket.{parsed_url.netloc}."
            )
            return cls(
                url,
                {
                    option: s3_conf[name]
                    for name, option in _S3_OPTIONS.items()
                    if s3_conf.get(name)
                },
            )
        prefixes = (
            ("dfs.", "fs.viewfs.", "hadoop.security.")
            if parsed_url.scheme in ("hdfs", "viewfs")
            else ()
        )
        return cls(
            url,
            {
                prefix + name: value
                for prefix in prefixes
                for name, value in get_settings(prefix).items()
            },
        )

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        scheme, _, rest = self.url.partition(":")
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.options), rest.lstrip("/")
        if scheme in ("hdfs", "viewfs"):
            host = urlsplit(self.url).netloc
            return fs.HadoopFileSystem(
                f"{scheme}://{host}", 0, extra_conf=self.options
            ), rest.removeprefix(f"//{host}")
        return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def write_file_atomically(
    file_system: fs.FileSystem, path: str, write_fn: Callable[[pa.NativeFile], object]
) -> None:
    """Write to a hidden temporary file and rename it to ``path``, so that retried or interrupted writes are safe."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as stream:
        write_fn(stream)
    file_system.move(temp_path, path)
