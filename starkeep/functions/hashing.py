"""Row hashes for detecting changes in a dimension member's tracked attributes."""

from starkeep.functions.text import utf16_length


def hash_payload(business_key: str, *attributes: str) -> str:
    """Serialize a dimension member as `id|n:value|n:value` for hashing.

    Length prefixes disambiguate values that contain delimiters. A prefix counts UTF-16 code units excluding
    trailing spaces, which the value retains. A null has an empty prefix and value, so it differs from an empty string.
    """
    parts = [f"string({business_key})"]
    for attribute in attributes:
        text = f"string({attribute})"
        parts += ["'|'", f"string({utf16_length(f'rtrim({text})')})", "':'", text]
    return f"concat_ws('', {', '.join(parts)})"


def sha256_hex(payload: str) -> str:
    """Return the SHA-256 digest of the payload's UTF-16LE bytes as lowercase hex."""
    return f"sha2(encode({payload}, 'UTF-16LE'), 256)"


def row_hash(business_key: str, *attributes: str) -> str:
    """Return a dimension member's 32-byte hash, as stored in the ledger."""
    return f"unhex({sha256_hex(hash_payload(business_key, *attributes))})"


def to_hex(binary: str) -> str:
    """Encode a binary value as lowercase hex."""
    return f"lower(hex({binary}))"
