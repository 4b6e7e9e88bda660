"""Conversion between object keys and file system paths.

A key may have segments that are empty, ``.``, ``..`` or too long for a file name, or be a directory prefix of another
key. Only such keys are escaped, using a Unicode noncharacter reserved for internal use.
"""

import re

_ESCAPE = "\ufdd0"
_UNESCAPE_MAP = {"/": "", "_": "", "0": "\0", "1": _ESCAPE}
_ESCAPE_SEQUENCE_PATTERN = re.compile(f"{_ESCAPE}([/_01])")
_MAX_NAME_BYTES = 255
_CHUNK_CHARACTERS = 60

# A directory with this name is ignored when decoding a key. It resolves name collisions between files and directories.
COLLISION_MARKER = _ESCAPE


def key_to_path_segments(key: str) -> list[str]:
    """Encode a key as path segments that cannot traverse outside the root. ``path_to_key`` decodes the joined path."""
    segments = []
    for part in key.split("/"):
        chunks = [part]
        if len(_escape(part).encode()) > _MAX_NAME_BYTES:
            end_offsets = range(len(part), 0, -_CHUNK_CHARACTERS)
            chunks = [
                part[max(0, end - _CHUNK_CHARACTERS) : end]
                for end in reversed(end_offsets)
            ]
        segments += [_escape(chunk) + _ESCAPE for chunk in chunks[:-1]]
        segments.append(
            f"{part}{_ESCAPE}_" if part in ("", ".", "..") else _escape(chunks[-1])
        )
    return segments


def path_to_key(path: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[1]], path)


def _escape(text: str) -> str:
    return text.replace(_ESCAPE, f"{_ESCAPE}1").replace("\0", f"{_ESCAPE}0")
