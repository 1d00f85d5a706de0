"""SQL expressions that encode sets of deliveries as bitmasks, so aggregates retain membership.

Group deliveries by ``BLOCK_EXPR`` and aggregate them with ``BLOCK_MASK_EXPR``. A wicket can then be
matched to its exact delivery without shuffling individual delivery rows.
"""


def _bit_position(seq: str) -> str:
    return f"int({seq} & 63)"


BLOCK_EXPR = "shiftright(delivery_seq, 6) AS block"
BLOCK_MASK_EXPR = f"bit_or(shiftleft(1L, {_bit_position('delivery_seq')})) AS mask"


def holds(seq: str) -> str:
    """Return SQL testing whether ``mask`` contains ``seq``, which must be in the same block."""
    return f"bit_get(mask, {_bit_position(seq)}) = 1"


def count_bits_from(seq: str) -> str:
    """Return SQL counting deliveries in ``mask`` at or after ``seq``, which must be in its block."""
    return f"bit_count(shiftrightunsigned(mask, {_bit_position(seq)}))"
