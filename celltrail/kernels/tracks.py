"""Sequential speed filter for track cleaning, applied to concatenated track segments."""

import numpy as np

from celltrail.functions.geo import EARTH_RADIUS_METRES

INITIAL_LOOKAHEAD = 16


def filter_by_speed(
    micros: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    sizes: np.ndarray,
    max_speed: float,
) -> np.ndarray:
    """Return a mask keeping each segment's first fix and each fix reachable at ``max_speed`` from the last kept one."""

    def is_reachable(origin: int | slice, target: slice) -> np.ndarray:
        sin_half_dlat, sin_half_dlon = (
            np.sin(np.radians(degrees[target] - degrees[origin]) / 2)
            for degrees in (lat, lon)
        )
        haversine = np.minimum(
            sin_half_dlat * sin_half_dlat
            + cos_lat[origin] * cos_lat[target] * sin_half_dlon * sin_half_dlon,
            1.0,
        )
        seconds = (micros[target] - micros[origin]) / 1e6
        return (
            2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine))
            <= max_speed * seconds
        )

    cos_lat = np.cos(np.radians(lat))
    segment_ends = np.repeat(np.cumsum(sizes), sizes)
    is_valid = np.ones(len(micros), dtype=bool)
    # A run of outliers can only start at a jump between consecutive fixes, so iterate over jumps instead of all fixes.
    jumps = np.flatnonzero(
        ~is_reachable(slice(None, -1), slice(1, None))
        & (segment_ends[:-1] == segment_ends[1:])
    )
    next_index = 0
    for anchor in jumps.tolist():
        if anchor < next_index:
            continue
        next_index = anchor + 2
        lookahead = INITIAL_LOOKAHEAD
        while next_index < segment_ends[anchor]:
            reachable_mask = is_reachable(
                anchor,
                slice(next_index, min(next_index + lookahead, segment_ends[anchor])),
            )
            if reachable_mask.any():
                next_index += int(reachable_mask.argmax())
                break
            next_index = next_index + len(reachable_mask)
            lookahead = lookahead * 4
        is_valid[anchor + 1 : next_index] = False
    return is_valid
