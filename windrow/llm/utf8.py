"""Incremental UTF-8 decoding for chunks that may split a multi-byte character."""

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Valid continuation byte ranges for each lead byte of a multi-byte sequence (RFC 3629, section 4).
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class IncrementalUtf8Decoder:
    """A state machine that emits each character as soon as its last byte arrives.

    The state is the sequence of continuation bytes still expected. Invalid bytes are replaced with
    U+FFFD, exactly as if the whole input were decoded at once.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        data = self._unfinished + data
        expected_ranges, pending_len = (), 0
        # A lead byte resets the state machine, so the last three bytes determine its state.
        for byte in data[-3:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                pending_len = pending_len + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                pending_len = 1
        complete_len = len(data) - pending_len if expected_ranges else len(data)
        self._unfinished = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def close(self) -> str:
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
