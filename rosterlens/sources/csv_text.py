"""Vectorized CSV tokenizer that finds record and cell boundaries within a task.

Outside a quoted cell, a quote is literal unless it is the cell's first character. An even-length run of quotes therefore
preserves the quote state, an odd-length run after a delimiter toggles it, and any other odd-length run resets it to unquoted.
"""

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _NEWLINE, _RETURN = b'",\n\r'


class MalformedCsvError(ValueError):
    """Raised when the text is not valid CSV."""


class Lines:
    """A chunk of complete CSV lines, which may begin inside a quoted cell."""

    def __init__(self, text: bytes, starts_quoted: bool = False) -> None:
        self._data = data = np.frombuffer(
            text if text[-1:] in (b"", b"\n") else text + b"\n", np.uint8
        )
        self._quotes = np.flatnonzero(data == _QUOTE)
        run_start_indices = np.flatnonzero(np.diff(self._quotes, prepend=-2) > 1)
        self._runs, self._lengths = self._quotes[run_start_indices], np.diff(
            run_start_indices, append=len(self._quotes)
        )
        # For a run at offset 0, index -1 wraps around to the last byte, which is always a newline.
        self._at_cell_start = np.isin(data[self._runs - 1], [_COMMA, _NEWLINE])
        is_odd = self._lengths % 2 == 1
        toggle_counts = starts_quoted + np.cumsum(is_odd & self._at_cell_start)
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~self._at_cell_start, toggle_counts, 0)
        )
        self._quoted_before = np.append(
            starts_quoted, (toggle_counts - toggles_at_reset) % 2 == 1
        )

    @property
    def ends_quoted(self) -> bool:
        """Whether the last line ends inside a quoted cell."""
        return bool(self._quoted_before[-1])

    def record_starts(self) -> np.ndarray:
        """Return the starting byte offset of each record, skipping blank lines."""
        line_starts = np.append(0, np.flatnonzero(self._data == _NEWLINE) + 1)[:-1]
        return self._unquoted(
            line_starts[~np.isin(self._data[line_starts], [_NEWLINE, _RETURN])]
        )

    def records(self) -> pa.ListArray:
        """Parse each record into unquoted cell values. The chunk must begin and end outside a quoted cell."""
        data = self._data
        carriage_returns = self._unquoted(np.flatnonzero(data == _RETURN))
        if (
            self.ends_quoted
            or not np.isin(data[carriage_returns + 1], [_NEWLINE, _RETURN]).all()
        ):
            raise MalformedCsvError
        cell_ends = self._unquoted(
            np.flatnonzero((data == _COMMA) | (data == _NEWLINE))
        )
        in_quotes = self._quoted_before[:-1]
        at_cell_start = self._at_cell_start
        literal_counts = np.where(
            in_quotes,
            self._lengths // 2,
            np.where(at_cell_start, (self._lengths - 1) // 2, self._lengths),
        )
        syntax_quotes = self._quotes[
            self._quotes >= np.repeat(self._runs + literal_counts, self._lengths)
        ]

        dropped_offsets = np.sort(
            np.concatenate([carriage_returns, cell_ends, syntax_quotes]), kind="stable"
        )
        offsets = np.append(
            0, cell_ends - np.searchsorted(dropped_offsets, cell_ends)
        ).astype(np.int32)
        cells = pa.StringArray.from_buffers(
            len(cell_ends),
            *map(pa.py_buffer, (offsets, np.delete(data, dropped_offsets)))
        )
        last_cell_indices = np.flatnonzero(data[cell_ends] == _NEWLINE)
        lines = pa.ListArray.from_arrays(np.append(0, last_cell_indices + 1), cells)
        return lines.take(
            np.searchsorted(cell_ends[last_cell_indices], self.record_starts())
        )

    def _unquoted(self, offsets: np.ndarray) -> np.ndarray:
        return offsets[~self._quoted_before[np.searchsorted(self._runs, offsets)]]
