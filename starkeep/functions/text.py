"""SQL expressions for string length checks and name parsing."""


def utf16_length(text: str) -> str:
    """Return the length in UTF-16 code units, the unit used for warehouse column limits.

    Only four-byte characters, such as emoji, count as two units. Encoding is skipped if the byte count rules them out.
    """
    encoded_length = f"octet_length(encode({text}, 'UTF-16LE')) div 2"
    return f"IF(octet_length({text}) - length({text}) < 3, length({text}), {encoded_length})"


def exceeds_length(text: str, limit: int) -> str:
    """Check whether the UTF-16 length exceeds `limit`. Byte length is an upper bound, so it is checked first."""
    return f"(octet_length({text}) > {limit} AND {utf16_length(text)} > {limit})"


def last_name(full_name: str) -> str:
    """Extract the text after the last ASCII space: empty if the name ends in a space, null if it has no spaces."""
    return f"CASE WHEN contains({full_name}, ' ') THEN substring_index({full_name}, ' ', -1) END"
