"""Spark SQL expression builders for order-dependent statistics over numbered slots, such as run lengths.

Collecting a group into an array and folding over it runs in interpreted mode. Instead, slot values are
bit-packed into a few integers by an ordinary code-generated aggregate, and runs are extracted from the
bit string with string functions. Each input row is one slot, with a zero-based ``slot`` column.
"""

_WORD_BITS = 63


def pack_slots(value: str, bit_width: int, num_slots: int) -> str:
    """Aggregate each slot's ``value`` (an integer of at most ``bit_width`` bits) for :func:`unpack_slot`."""
    return f"array({', '.join(_words(value, bit_width, num_slots))})"


def unpack_slot(packed: str, slot: str, bit_width: int) -> str:
    """Extract one slot's value from the result of :func:`pack_slots`."""
    slots_per_word = _WORD_BITS // bit_width
    return f"int(shiftright({packed}[({slot}) div {slots_per_word}], ({slot}) % {slots_per_word} * {bit_width}) & {2**bit_width - 1})"


def build_slot_mask(condition: str, num_slots: int) -> str:
    """Aggregate slots into a bit string with 1 where ``condition`` holds and 0 elsewhere."""
    bit_strings = (
        f"rpad(reverse(bin({word})), {_WORD_BITS}, '0')"
        for word in _words(f"if({condition}, 1, 0)", 1, num_slots)
    )
    return f"left(concat({', '.join(bit_strings)}), {num_slots})"


def count_set_slots(mask: str) -> str:
    """Count the set slots in a mask from :func:`build_slot_mask`."""
    return f"length(replace({mask}, '0'))"


def longest_run_length(mask: str) -> str:
    """Return the length of the longest run in a mask from :func:`build_slot_mask`."""
    return f"length(array_max(split({mask}, '0')))"


def run_lengths(mask: str) -> str:
    """Return all run lengths in a mask from :func:`build_slot_mask`, or ``[0]`` if there are no runs."""
    return f"transform(split(btrim({mask}, '0'), '0+'), _run -> length(_run))"


def find_runs(mask: str) -> str:
    """Return the runs in a :func:`build_slot_mask` mask as (``first``, ``last``) slot structs; null if none."""
    prev_end = "coalesce(try_element_at(_runs, -1).last, -1)"
    return f"""aggregate(
        regexp_extract_all({mask}, r'\\G0*+1+', 0),
        cast(array() AS array<struct<first: int, last: int>>),
        (_runs, _next) -> array_append(
            _runs, named_struct('first', {prev_end} + instr(_next, '1'), 'last', {prev_end} + length(_next))),
        _runs -> if(size(_runs) > 0, _runs, NULL))"""


def _words(value: str, bit_width: int, num_slots: int) -> list[str]:
    slots_per_word = _WORD_BITS // bit_width
    shifted = f"shiftleft(bigint({value}), slot % {slots_per_word} * {bit_width})"
    return [
        f"bit_or({shifted}) FILTER (WHERE slot BETWEEN {first_slot} AND {first_slot + slots_per_word - 1})"
        for first_slot in range(0, num_slots, slots_per_word)
    ]
