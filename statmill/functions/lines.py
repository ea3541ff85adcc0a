"""Split the bytes of a text file at line boundaries without decoding them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_ranges(content: Column, n_bytes: int) -> Column:
    """Split the content into consecutive, line-aligned chunks of roughly `n_bytes`.

    Candidate split points are placed every `n_bytes`. Each is advanced to the next CR or LF to keep
    lines intact, or dropped if there is none before the next candidate. Neither byte occurs inside
    a multibyte UTF-8 character, so each chunk can be decoded independently.
    """

    def split_into_chunks(data: Column) -> Column:
        size = F.octet_length(data)

        def align_to_line_end(pos: Column) -> Column:
            block = F.substring(data, pos + 1, n_bytes).cast("string")
            shift = F.octet_length(
                F.substring_index(F.substring_index(block, "\n", 1), "\r", 1)
            )
            aligned = _bind_once(
                shift, lambda n: F.when((n < n_bytes) & (pos + n < size), pos + n)
            )
            return F.when(pos == 0, pos).otherwise(aligned)

        def split_at(starts: Column) -> Column:
            def extract_chunk(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(starts, index + 1), size)
                return F.substring(data, start + 1, end - start)

            return F.transform(starts, extract_chunk)

        offsets = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(n_bytes))
        return _bind_once(
            F.filter(F.transform(offsets, align_to_line_end), F.isnotnull), split_at
        )

    return _bind_once(content, split_into_chunks)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark copies binary values on every access."""
    return F.transform(F.array(value), lambda x: func(x))[0]
