"""WARC (ISO 28500) record format and file system helpers shared by the reader and writer."""

import base64
import hashlib
import re
from urllib.parse import quote

from pyarrow import fs

# The zlib `wbits` value that selects the gzip format.
GZIP_WBITS = 31
BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
