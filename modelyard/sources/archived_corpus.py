"""Convert an archived corpus into a training channel of token sequences.

Such a corpus is often a single multi-gigabyte line. Tokens are therefore grouped into sequences as they are streamed
from the archive, so no archive, member or line is ever fully loaded into memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import IO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, replace

from modelyard.plans.folders import Folder
from modelyard.sources.archive_entries import READ_SIZE
from modelyard.sources.archives import ArchiveStore
from modelyard.sources.corpus import SEQUENCE_LENGTH
from modelyard.sources.files import FolderStore, ScanResult

WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\r\n", b"   ")
SPACE, LINE_FEED = b" \n"


def read_archived_corpus(archives: Folder, length: int = SEQUENCE_LENGTH) -> ScanResult:
    """Return ``file_id, member, sequence_no, n_tokens, tokens`` for the text members of all archives under a folder.

    Tokens are delimited by space, tab, CR and LF, and ``tokens`` joins them with single spaces. Each member's
    sequences are numbered from 1 and span line breaks; only the last may have fewer than ``length`` tokens.
    """
    if length < 1:
        raise ValueError("a sequence needs at least one token")
    store = ArchiveStore.over(
        FolderStore(archives), cut=partial(wrapped_tokens, length)
    )
    sequences = store.member_lines().toDF("file_id", "member", "sequence_no", "tokens")
    n_tokens = octet_length("tokens") - octet_length(replace("tokens", lit(" "))) + 1
    return ScanResult(
        sequences.select(*sequences.columns[:-1], n_tokens.alias("n_tokens"), "tokens"),
        store.rejected,
    )


def unpack_corpus(
    archives: Folder, output: Folder, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write one sequence per line to the plain-text ``train`` channel, and rejects to the ``rejected`` table."""
    sequences = read_archived_corpus(archives, length).set_aside_in(output)
    output.write_lines("train", sequences.select("tokens"))
    return sequences


def wrapped_tokens(
    length: int, stream: IO[bytes], read_size: int = READ_SIZE
) -> Iterator[bytes]:
    """Rewrap a stream to ``length`` tokens per line and yield line-aligned chunks. A token may span multiple reads."""
    line_buffer = bytearray()
    n_buffered = 0
    in_token = False
    for block in chain(iter(partial(stream.read, read_size), b""), [b" "]):
        byte_values = np.frombuffer(block.translate(WHITESPACE_TO_SPACE), np.uint8)
        is_token = byte_values != SPACE
        normalized = byte_values[is_token | np.append(in_token, is_token[:-1])]
        in_token = is_token[-1]
        token_ends = np.flatnonzero(normalized == SPACE)
        line_ends = token_ends[length - n_buffered - 1 :: length]
        n_buffered = (n_buffered + len(token_ends)) % length
        if len(line_ends):
            normalized[line_ends] = LINE_FEED
            complete_lines, normalized = np.split(normalized, [line_ends[-1] + 1])
            yield bytes(line_buffer) + complete_lines.tobytes()
            line_buffer.clear()
        line_buffer += normalized.tobytes()
    if line_buffer:
        yield bytes(line_buffer[:-1])
