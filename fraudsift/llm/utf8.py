"""An incremental UTF-8 state machine, for tokens that end in the middle of a character."""

REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed UTF-8 (RFC 3629): maps each lead byte range to its required continuation byte ranges.
_SEQUENCES = {
    range(0x00, 0x80): (),
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: rest for lead_bytes, rest in _SEQUENCES.items() for byte in lead_bytes
}


class Utf8StateMachine:
    """Emits only complete characters, and replaces each malformed sequence with one U+FFFD.

    The state is the continuation byte ranges still expected. At most three bytes are buffered.
    """

    def __init__(self):
        self._expected: tuple[range, ...] = ()
        self._held = bytearray()

    def feed(self, data: bytes) -> bytes:
        """Consume ``data`` and return well-formed UTF-8, buffering any incomplete character."""
        output = bytearray()
        for byte in data:
            if self._expected and byte in self._expected[0]:
                self._expected = self._expected[1:]
            else:
                output += self.finish()
                if byte not in _CONTINUATIONS_BY_LEAD_BYTE:
                    output += REPLACEMENT_BYTES
                    continue
                self._expected = _CONTINUATIONS_BY_LEAD_BYTE[byte]
            self._held.append(byte)
            if not self._expected:
                output += self._held
                self._held.clear()
        return bytes(output)

    def finish(self) -> bytes:
        """Reset the state, returning U+FFFD if an incomplete character was discarded."""
        was_incomplete = bool(self._expected)
        self._expected = ()
        self._held.clear()
        return REPLACEMENT_BYTES if was_incomplete else b""
