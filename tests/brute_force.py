"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import numpy as np


def great_circle_km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.clip(np.sin((lat2 - lat1) / 2) ** 2 + lon_term, 0, 1)))
    )


def mean_km(points, lat, lon):
    return great_circle_km(*np.transpose(points), lat, lon).mean()


def min_mean_distance_km(points):
    """Find the minimum mean distance by coarse-to-fine grid search from the best input point."""
    points = np.array(points)
    best = min(np.unique(points, axis=0), key=lambda point: mean_km(points, *point))
    grid = np.array([(y, x) for y in range(-2, 3) for x in range(-2, 3)], dtype=float)
    for step in 0.1 * 0.7 ** np.arange(40):
        axis_scale = (1, 1 / max(np.cos(np.radians(best[0])), 1e-4))
        best = min(
            best + grid * step * axis_scale, key=lambda point: mean_km(points, *point)
        )
    return mean_km(points, *best)


def lloyd(points, sites, iterations):
    """Run Lloyd's algorithm; return the final sites and each point's nearest site and distance."""
    sites = np.array(sites)
    for iteration in range(iterations + 1):
        distances_km = great_circle_km(
            points[:, :1], points[:, 1:], sites[:, 0], sites[:, 1]
        )
        nearest = distances_km.argmin(axis=1)
        if iteration < iterations:
            for site in np.unique(nearest):
                sites[site] = points[nearest == site].mean(axis=0)
    return sites, nearest, distances_km.min(axis=1)


def check_similar_sets(matches, sets, threshold=0.6):
    """Check matches against exact Jaccard similarity, allowing no false positives or negatives."""
    sets = {key: codes for key, codes in sets.items() if len(codes) >= 5}
    vocabulary = sorted(set().union(*sets.values()))
    membership = np.array(
        [[code in codes for code in vocabulary] for codes in sets.values()], float
    )
    intersection_sizes = membership @ membership.T
    union_sizes = (
        membership.sum(axis=1) + membership.sum(axis=1)[:, None] - intersection_sizes
    )
    np.fill_diagonal(intersection_sizes, 0)
    max_similarity = dict(zip(sets, (intersection_sizes / union_sizes).max(axis=1)))

    for key, size, match, similarity in matches:
        assert key != match and size == len(sets[key])
        assert similarity == len(sets[key] & sets[match]) / len(sets[key] | sets[match])
        assert similarity >= threshold
    matched_keys = {match[0] for match in matches}
    assert len(matched_keys) == len(matches)
    assert matched_keys and matched_keys == {
        key for key in sets if max_similarity[key] >= threshold
    }
