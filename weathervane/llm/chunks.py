"""Token ids of long texts from ids of their space-separated chunks.

In the byte-level vocabulary used here no token spans the border before a
space that stands between two other characters, so a text's ids are those of
its chunks, one after the other.  Natural text repeats its chunks, and a
dictionary lookup per chunk costs far less than an encoding.
"""

from __future__ import annotations

from collections.abc import Callable

END_OF_TEXT = "<|endoftext|>"


class Recent(dict):
    """A cache that computes what it lacks and forgets what has not been used for long.

    Holds two generations of ``limit`` keys each: when the younger is full it
    becomes the older, from which keys in use come back.  ``always`` are
    entries that are never forgotten.
    """

    def __init__(self, make: Callable, limit: int, always: dict | None = None):
        super().__init__(always or {})
        self.make, self.limit, self.always, self.older = make, limit, always or {}, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.make(key)
        if len(key) <= 40:
            if len(self) >= self.limit + len(self.always):
                self.older = dict(self)
                self.clear()
                self.update(self.always)
            self[key] = value
        return value


class _Irregular(Exception):
    """A chunk whose borders are not borders between tokens."""


class ChunkIds:
    """Packed ids (little-endian, four bytes each) of texts, by way of a cache of chunks.

    ``encode`` gives the packed ids of ordinary text.  A chunk stands for
    itself with the space before it; the chunk that begins a text is looked up
    as a one-element tuple.
    """

    def __init__(self, encode: Callable[[str], bytes], end_of_text_id: int, limit: int = 150_000):
        self.encode = encode
        self.chunks = Recent(self._chunk, limit)
        self.end_of_text = end_of_text_id.to_bytes(4, "little")

    def _chunk(self, key: str | tuple[str]) -> bytes:
        chunk = key if isinstance(key, str) else key[0]
        if not chunk or chunk[0].isspace() or chunk[-1].isspace() or END_OF_TEXT in chunk:
            raise _Irregular
        return self.encode(" " + chunk if key is chunk else chunk)

    def of(self, text: str | None) -> bytes:
        """Packed ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        chunks = text.split(" ")
        chunks[0] = (chunks[0],)
        try:
            return b"".join(map(self.chunks.__getitem__, chunks))
        except _Irregular:
            # Runs of white space or the end-of-text mark: encode the text between the marks whole.
            return self.end_of_text.join(self.encode(part) if part else b"" for part in text.split(END_OF_TEXT))
