"""Brute-force reference implementations used to verify the distributed operators."""

import csv
import math
import re
from datetime import datetime

import numpy as np

from meterwatch.schema import MEASURES, METERS


def find_nearest_neighbours(
    points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k nearest neighbours and distances, breaking ties by lowest index."""
    distances = np.array(
        [np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points]
    )
    np.fill_diagonal(distances, np.inf)
    neighbours = np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    return neighbours, np.take_along_axis(distances, neighbours, axis=1)


def outlier_factors(
    points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's k-distance, local reachability density and local outlier factor."""
    neighbours, distances = find_nearest_neighbours(points, k)
    k_distance = distances[:, -1]
    density = 1 / (np.maximum(distances, k_distance[neighbours]).mean(axis=1) + 1e-10)
    return k_distance, density, density[neighbours].mean(axis=1) / density


def isolation_scores(nodes: list, points: np.ndarray) -> np.ndarray:
    """Compute isolation forest scores by traversing each tree in a collected node table."""

    def average_path_length(n_samples):
        if n_samples <= 2:
            return n_samples - 1
        return (
            2 * (math.log(n_samples - 1) + 0.5772156649)
            - 2 * (n_samples - 1) / n_samples
        )

    nodes_by_id = {(node.tree_id, node.node_id): node for node in nodes}
    roots = [node for node in nodes if node.node_id == 1]

    def path_length(node, point):
        while node.feature is not None:
            child_id = 2 * node.node_id + int(point[node.feature] > node.threshold)
            node = nodes_by_id[node.tree_id, child_id]
        return node.depth + average_path_length(node.sample_rows)

    means = np.array(
        [np.mean([path_length(root, point) for root in roots]) for point in points]
    )
    return 2 ** (-means / average_path_length(roots[0].sample_rows))


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse a day-first or ISO timestamp, returning None if it is invalid."""
    time_pattern = r"(?P<hour>\d\d?):(?P<minute>\d\d)(?::(?P<second>\d\d))?"
    for pattern in (
        rf"(?P<day>\d\d?)-(?P<month>\d\d?)-(?P<year>\d{{4}})(?: {time_pattern})?",
        rf"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{{4}})(?: {time_pattern})?",
        rf"(?P<year>\d{{4}})-(?P<month>\d\d)-(?P<day>\d\d)(?:[ T]{time_pattern})?",
    ):
        if match := re.fullmatch(pattern, (text or "").strip(" "), re.ASCII):
            try:
                return datetime(
                    **{part: int(n) for part, n in match.groupdict(0).items()}
                )
            except ValueError:
                return None
    return None


def number(text: str | None) -> float | None:
    """Parse a finite decimal number, returning None if it is invalid."""
    text = (text or "").strip(" ")
    if set(text) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def split_numbered_lines(text: str) -> list[tuple[int, str]]:
    """Return a file's non-empty lines with their 1-based line numbers."""
    lines = (
        line.removesuffix("\r") for line in text.removeprefix("\ufeff").split("\n")
    )
    return [(line_no, line) for line_no, line in enumerate(lines, start=1) if line]


def parse_csv(text: str) -> tuple[list[str], dict[int, list[str | None]], list[int]]:
    """Return the header, the padded fields of accepted lines and the rejected line numbers."""
    lines = split_numbered_lines(text)
    header = next(csv.reader([lines[0][1]])) if lines else []
    accepted = {}
    rejected = []
    for line_no, line in lines[1:]:
        # Append a sentinel line to detect an unclosed quote, which would consume it.
        fields, *sentinel_rows = csv.reader([line, "following"])
        if not sentinel_rows or len(fields) > len(header):
            rejected.append(line_no)
        else:
            padded = fields + [""] * (len(header) - len(fields))
            accepted[line_no] = [
                None if f in ("", "NA", "NaN", "null") else f for f in padded
            ]
    return header, accepted, rejected


def parse_drop_folder(files: dict[str, str]) -> list[tuple]:
    """Parse a folder of CSV exports into typed readings."""
    rows = []
    for path, text in files.items():
        if path.endswith(".csv") and "/" not in path:
            header, accepted, _ = parse_csv(text)
            for line_no, fields in accepted.items():
                record = dict(reversed(list(zip(header, fields))))
                key = parse_timestamp(record.get("timestamp")), record.get(
                    "building_id"
                )
                rows.append(
                    (path, line_no, *key, *(number(record.get(n)) for n in MEASURES))
                )
    return sorted(rows)


def parse_meter_files(files: list[tuple[str, str, str]]) -> list[tuple]:
    """Parse wide-format files, given as (path, meter, text), keeping the last value per cell."""
    readings = {}
    for _, meter, text in sorted(files):
        lines = (
            [line.split(",") for _, line in split_numbered_lines(text)]
            if meter in METERS
            else []
        )
        for time, *values in lines[1:]:
            for building, value in zip(lines[0][1:], values):
                if parse_timestamp(time) and number(value) is not None:
                    readings.setdefault((building, parse_timestamp(time)), {})[
                        meter
                    ] = number(value)
    return sorted(
        (*key, *map(meter_values.get, METERS)) for key, meter_values in readings.items()
    )
