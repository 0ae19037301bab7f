"""Brute-force reference implementations of jobs with no SQL equivalent. Each takes the input table directory."""

import csv
import hashlib
import heapq
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from itertools import combinations
from operator import itemgetter

import numpy as np

from airlattice.catalog import all_jobs, equivalent_sql
from airlattice.schemas import AIRLINE, AIRPORT, MARKET, MARKET_COLUMNS
from tests.comparing import connect_duckdb
from tests.samples import read_table

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in MARKET}

Graph = dict[str, set[str]]


def csv_rows(content: bytes) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]


def parse_value(
    name: str, text: str, column_types: dict[str, str] = COLUMN_TYPES
) -> object:
    dtype = column_types.get(name, "string")
    if not text or dtype == "string":
        return text or None
    if dtype == "date":
        return date.fromisoformat(
            text if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else ""
        )
    value = float(text) if dtype == "double" else int(text)
    limit = {"int": 2**31, "bigint": 2**63, "double": math.inf}[dtype]
    if not -limit <= value < limit:
        raise ValueError(text)
    return value


def load(content: bytes) -> tuple[list[dict], list[tuple]]:
    """Parse a CSV file into valid rows and rejects. Each reject is (record number, reason, column, value)."""
    header, *records = csv_rows(content) or [[]]
    if "ItinID" not in header:
        return [], [(0, "no_key_column" if header else "empty_file", None, None)]
    valid_rows, rejects = [], []
    for record_no, fields in enumerate(records, 1):
        if len(fields) != len(header):
            rejects.append((record_no, "field_count", None, None))
            continue
        row = {"record_no": record_no}
        try:
            for name, text in zip(header, fields):
                key = name.lower() + ".1" * (name.lower() in row)
                row |= {key: parse_value(key, text)} if name else {}
            valid_rows.append(row)
        except ValueError:
            rejects.append((record_no, "bad_number", name, text))
    return valid_rows, rejects


def unzip(content: bytes | None) -> tuple[str, dict[str, bytes]]:
    if content is None:
        return "missing", {}
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    if archive.testzip():
        return "corrupt", {}
    return "ok", {
        name: archive.read(name)
        for name in archive.namelist()
        if not name.endswith("/")
    }


def read_landed_csv_files(folder: str) -> dict[str, bytes]:
    files = read_table(folder, "landing_files")
    return {
        file["file_path"]: file["content"]
        for file in files
        if file["file_path"].endswith(".csv")
    }


def iter_zipped_csv_files(folder: str) -> Iterator[tuple[dict, str, bytes]]:
    for archive in read_table(folder, "survey_archives"):
        yield from (
            (archive, name, text)
            for name, text in unzip(archive["content"])[1].items()
            if name[-4:] == ".csv"
        )


def total_miles(rows: list[dict]) -> float | None:
    miles = [
        row["mktmilesflown"] for row in rows if row.get("mktmilesflown") is not None
    ]
    return sum(miles) if miles else None


def load_csv_tree(folder: str) -> list[tuple]:
    rows = (
        row for text in read_landed_csv_files(folder).values() for row in load(text)[0]
    )
    return [tuple(map(row.get, (*MARKET_COLUMNS, "remarks"))) for row in rows]


def load_csv_tree_inferred(folder: str) -> Iterator[tuple]:
    numeric_casts = {"bigint": int, "double": float}
    casts = {
        name.lower(): numeric_casts.get(dtype, str)
        for name, *_, dtype, _ in csv_type_inference(folder)
    }
    extra_columns = sorted(casts.keys() - set(MARKET_COLUMNS))
    for row in (
        row for text in read_landed_csv_files(folder).values() for row in load(text)[0]
    ):
        yield *map(row.get, MARKET_COLUMNS), *(
            row.get(name) and casts[name](row[name]) for name in extra_columns
        )


def evolve_market_table(folder: str) -> Iterator[tuple]:
    parsers = {
        "bigint": (r"-?[0-9]{1,18}", int),
        "double": (r"-?[0-9]+(\.[0-9]+)?", float),
        "string": ("(?s).*", str),
    }
    fields_by_column = defaultdict(list)
    for file in read_table(folder, "csv_deliveries"):
        for row in load(file["content"])[0]:
            for name in filter(row.get, row.keys() - {"record_no", *MARKET_COLUMNS}):
                value_type = next(
                    dtype
                    for dtype, (pattern, _) in parsers.items()
                    if re.fullmatch(pattern, row[name])
                )
                fields_by_column[name].append(
                    (
                        value_type,
                        file["load_no"],
                        file["file_id"],
                        row.get("mktid"),
                        row[name],
                    )
                )
    for name, fields in fields_by_column.items():
        dtype = max((value_type for value_type, *_ in fields), key=list(parsers).index)
        type_load_no = min(
            load_no for value_type, load_no, *_ in fields if value_type == dtype
        )
        for *_, file_id, mktid, text in fields:
            values = (
                parsers[dtype][1](text) if output_type == dtype else None
                for output_type in parsers
            )
            yield file_id, mktid, name, dtype, type_load_no, *values


def load_dimension_tables(folder: str) -> Iterator[tuple]:
    dimensions = {"airports": (AIRPORT, 2), "carriers": (AIRLINE, 1)}
    latest = {lookup: {} for lookup in dimensions}
    for file in sorted(
        read_table(folder, "lookup_files"),
        key=lambda file: (file["published_at"], file["file_id"]),
    ):
        if file["lookup"] not in dimensions:
            continue
        (schema, num_required), rows_by_key = dimensions[file["lookup"]], defaultdict(
            list
        )
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        header, *records = csv_rows(file["content"]) or [[]]
        for fields in records:
            with suppress(ValueError):
                raw_values = dict(zip(map(str.lower, header), fields, strict=True))
                row = tuple(
                    parse_value(name, raw_values.get(name), column_types)
                    for name in column_types
                )
                if None not in row[:num_required]:
                    rows_by_key[row[0]].append(row)
        latest[file["lookup"]] |= rows_by_key
    yield from (
        ("airport_codes", *rows[-1], None, None) for rows in latest["airports"].values()
    )
    yield from (
        ("airlines", *[None] * len(AIRPORT), *row)
        for rows in latest["carriers"].values()
        for row in set(rows)
    )


def repair_landing_tree(folder: str) -> Iterator[tuple]:
    verified = {}
    for archive in sorted(
        read_table(folder, "survey_archives"),
        key=itemgetter("published_at", "archive_name"),
    ):
        status, members = unzip(archive["content"])
        files = (
            {archive["archive_name"]: archive["content"]} | members
            if status == "ok"
            else {}
        )
        verified |= {
            f"data/{archive['year']}/{name}": (archive["archive_name"], data)
            for name, data in files.items()
        }
    for file in read_table(folder, "landing_files"):
        landed = file["content"]
        name, repaired = verified.get(file["file_path"], (None, landed))
        status = (
            "intact"
            if landed == repaired
            else "cut_off" if repaired.startswith(landed) else "altered"
        )
        digest = hashlib.sha256(repaired).hexdigest()
        yield file["file_path"], name, status if name else "unverified", len(
            landed
        ), len(repaired), digest


def stream_csv_ingest(folder: str) -> list[tuple]:
    return [
        (
            path,
            len(rows),
            len({row["itinid"] for row in rows} - {None}),
            total_miles(rows),
        )
        for path, text in read_landed_csv_files(folder).items()
        if (rows := load(text)[0])
    ]


def csv_rejects(folder: str) -> list[tuple]:
    return [
        (path, *reject)
        for path, text in read_landed_csv_files(folder).items()
        for reject in load(text)[1]
    ]


def scan_zipped_csv(folder: str) -> list[tuple]:
    return [
        (archive["archive_name"], name, *map(row.get, ("record_no", *MARKET_COLUMNS)))
        for archive, name, text in iter_zipped_csv_files(folder)
        for row in load(text)[0]
    ]


def csv_header_drift(folder: str) -> Iterator[tuple]:
    sizes_by_header = defaultdict(dict)
    for path, text in read_landed_csv_files(folder).items():
        sizes_by_header[tuple(filter(None, (csv_rows(text) or [[]])[0]))][path] = len(
            text
        )
    for header, sizes in sizes_by_header.items():
        known = [name.lower() for name in header if name.lower() in MARKET_COLUMNS]
        missing = "|".join(name for name in MARKET_COLUMNS if name not in known)
        extra = "|".join(name for name in header if name.lower() not in known)
        reordered = known != sorted(known, key=MARKET_COLUMNS.index)
        yield "|".join(header), len(sizes), sum(sizes.values()), min(
            sizes
        ), missing, extra, reordered


def csv_type_inference(folder: str) -> Iterator[tuple]:
    patterns = {
        "empty": "",
        "bigint": r"|-?[0-9]{1,18}",
        "double": r"|-?[0-9]+(\.[0-9]+)?",
        "string": "(?s).*",
    }
    type_counts = defaultdict(Counter)
    empty_counts = Counter()
    for header, *records in filter(
        None, map(csv_rows, read_landed_csv_files(folder).values())
    ):
        for name, *values in zip(
            header, *(record for record in records if len(record) == len(header))
        ):
            matches = (
                dtype
                for dtype, regex in patterns.items()
                if all(re.fullmatch(regex, text) for text in values)
            )
            type_counts[name][next(matches)] += 1
            empty_counts[name] += values.count("")
    for name in type_counts.keys() - {""}:
        yield name, *(type_counts[name][dtype] for dtype in patterns), max(
            type_counts[name], key=list(patterns).index
        ), empty_counts[name]


def archive_members(folder: str) -> list[tuple]:
    rows = []
    for archive in read_table(folder, "survey_archives"):
        status, members = unzip(archive["content"])
        member_stats = [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in members.items()
        ]
        rows += [
            (archive["archive_name"], status, *member)
            for member in member_stats or [(None, None, None)]
        ]
    digest_counts = Counter(row[-1] for row in rows)
    return [(*row, row[-1] and digest_counts[row[-1]]) for row in rows]


def fetch_and_extract_archives(folder: str) -> list[tuple]:
    existing_files = {
        file["file_path"]: file["content"]
        for file in read_table(folder, "landing_files")
    }
    files, report = dict(existing_files), []
    for archive in read_table(folder, "survey_archives"):
        if 2010 <= archive["year"] <= 2019 and 1 <= archive["quarter"] <= 4:
            zip_path = f"data/{archive['year']}/{archive['archive_name']}"
            csv_path = zip_path[:-4] + ".csv"
            fetch_status = "kept"
            extract_status = "kept"
            if zip_path not in existing_files:
                files[zip_path], fetch_status = archive["content"], (
                    "failed" if archive["content"] is None else "fetched"
                )
            if csv_path not in existing_files:
                status, members = unzip(files[zip_path])
                files |= {
                    f"data/{archive['year']}/{name}": data
                    for name, data in members.items()
                }
                extract_status = "extracted" if status == "ok" else "failed"
            report.append(
                (
                    archive["archive_name"],
                    zip_path,
                    csv_path,
                    fetch_status,
                    extract_status,
                )
            )
    sizes = {
        path: len(content) for path, content in files.items() if content is not None
    }
    return [(*row, sizes.get(row[1]), sizes.get(row[2])) for row in report]


def ingest_survey(folder: str) -> Iterator[tuple]:
    archives = read_table(folder, "survey_archives")
    for period in (
        (year, quarter) for year in range(2010, 2020) for quarter in (1, 2, 3, 4)
    ):
        unzipped = [
            unzip(row["content"])
            for row in archives
            if (row["year"], row["quarter"]) == period
        ]
        parsed = [
            load(text)
            for _, members in unzipped
            for name, text in members.items()
            if name.endswith(".csv")
        ]
        rows = [row for valid_rows, _ in parsed for row in valid_rows]
        num_rejected = sum(reject[0] > 0 for _, rejects in parsed for reject in rejects)
        yield *period, len(unzipped), sum(
            status != "ok" for status, _ in unzipped
        ), len(rows), num_rejected, total_miles(rows)


def archives_to_graph_links(folder: str) -> Iterator[tuple]:
    carriers = {"UA", "WN", "AA", "DL", "AS"} & {
        row["code"] for row in read_table(folder, "airlines")
    }
    airport_codes = defaultdict(list)
    route_miles = defaultdict(list)
    for airport in read_table(folder, "airport_codes"):
        if airport["airport"] is not None:
            airport_codes[airport["airport_id"]].append(airport["airport"])
    for row in (
        row
        for archive, _, text in iter_zipped_csv_files(folder)
        if archive["year"] == 2019
        for row in load(text)[0]
    ):
        if row.get("year") == 2019 and row.get("opcarrier") in carriers:
            for source in airport_codes[row.get("originairportid")]:
                for target in airport_codes[row.get("destairportid")]:
                    route_miles[row["opcarrier"], source, target].append(
                        row.get("mktmilesflown")
                    )
    for (carrier, source, target), miles in route_miles.items():
        if source <= target or (carrier, target, source) not in route_miles:
            non_null_miles = [value for value in miles if value is not None]
            yield carrier, source, target, (
                int(sum(non_null_miles) / len(non_null_miles))
                if non_null_miles
                else None
            )


def _run_equivalent_sql(folder: str, job_name: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(equivalent_sql(all_jobs()[job_name])).fetchall()


def weighted_graphs(folder: str) -> dict[tuple, dict[tuple[str, str], int | None]]:
    graphs = defaultdict(dict)
    for year, carrier, source, target, *_, weight, _reverse in _run_equivalent_sql(
        folder, "graph_links"
    ):
        if source != target:
            graphs[year, carrier][min(source, target), max(source, target)] = weight
    return graphs


def unweighted_graphs(folder: str) -> dict[tuple, Graph]:
    graphs = defaultdict(dict)
    for year, carrier, airport, *_ in _run_equivalent_sql(folder, "graph_nodes"):
        graphs[year, carrier][airport] = set()
    for key, links in weighted_graphs(folder).items():
        for u, v in links:
            graphs[key][u].add(v)
            graphs[key][v].add(u)
    return graphs


def search(graph: Graph, source: str) -> tuple[dict[str, int], Counter]:
    """Run a breadth-first search and return the hop count and number of shortest paths to each reachable node."""
    hops = {source: 0}
    path_counts = Counter([source])
    queue = [source]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
            if hops[neighbour] == hops[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return hops, path_counts


def component_sizes(graph: Graph) -> list[int]:
    unvisited, sizes = set(graph), []
    while unvisited:
        component = search(graph, unvisited.pop())[0]
        unvisited -= component.keys()
        sizes.append(len(component))
    return sizes


def closeness_of(graph: Graph) -> Iterator[tuple]:
    for node in graph:
        hops = [distance for distance in search(graph, node)[0].values() if distance]
        yield node, len(hops), sum(h <= 2 for h in hops), sum(hops), max(
            hops, default=0
        ), len(hops) / (sum(hops) or 1)


def betweenness_of(graph: Graph) -> Iterator[tuple]:
    bfs_results = [search(graph, node) for node in graph]
    hops = np.array(
        [
            [distances.get(node, np.nan) for node in graph]
            for distances, _ in bfs_results
        ],
        float,
    )
    path_counts = np.array(
        [[counts[node] for node in graph] for _, counts in bfs_results], float
    )
    np.fill_diagonal(hops, np.nan)
    for i, node in enumerate(graph):
        via_node = np.add.outer(hops[i], hops[i]) == hops
        betweenness = float(
            (
                np.outer(path_counts[i], path_counts[i])[via_node]
                / path_counts[via_node]
            ).sum()
            / 2
        )
        yield node, betweenness, betweenness / (math.comb(len(graph) - 1, 2) or 1)


def cores_of(graph: Graph) -> list[tuple]:
    core_numbers, remaining, k = {}, set(graph), 0
    while remaining:
        while pruned := {
            node for node in remaining if len(graph[node] & remaining) <= k
        }:
            core_numbers, remaining = (
                core_numbers | dict.fromkeys(pruned, k),
                remaining - pruned,
            )
        k += 1
    return [
        (node, len(graph[node]), core, core == k - 1)
        for node, core in core_numbers.items()
    ]


def outages_of(graph: Graph) -> Iterator[tuple]:
    connected_pairs = sum(math.comb(size, 2) for size in component_sizes(graph))
    for hub in sorted(
        filter(graph.get, graph), key=lambda node: (-len(graph[node]), node)
    )[:3]:
        sizes = component_sizes(
            {
                node: neighbours - {hub}
                for node, neighbours in graph.items()
                if node != hub
            }
        )
        hub_pairs = len(search(graph, hub)[0]) - 1
        remaining_pairs = sum(math.comb(size, 2) for size in sizes)
        yield hub, len(graph[hub]), len(sizes), max(
            sizes
        ), connected_pairs - hub_pairs - remaining_pairs


def shortest_of(links: dict) -> list[tuple]:
    graph = defaultdict(dict)
    for (u, v), weight in links.items():
        if weight is not None and weight >= 0:
            graph[u][v] = graph[v][u] = weight
    hub = min(graph, key=lambda node: (-len(graph[node]), node), default=None)
    distances = {}
    queue = [(0, 0, hub)] if graph else []
    while queue:
        miles, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = miles, hops
            for neighbour, weight in graph[node].items():
                heapq.heappush(queue, (miles + weight, hops + 1, neighbour))
    return [(node, hub, *distances.get(node, (None, None))) for node in graph]


def forest_of(links: dict) -> Iterator[tuple]:
    forest = defaultdict(set)
    for weight, u, v in sorted(
        (weight, *edge) for edge, weight in links.items() if weight is not None
    ):
        if v not in search(forest, u)[0]:
            forest[u].add(v)
            forest[v].add(u)
            yield u, v, weight


def flat_map_graphs(graphs: dict, func) -> list[tuple]:
    return [(*key, *row) for key, graph in graphs.items() for row in func(graph)]


def exact_pagerank(flows: dict[tuple[int, int], int]) -> dict[int, float]:
    node_index = {
        airport: i
        for i, airport in enumerate({airport for route in flows for airport in route})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for (origin, destination), passengers in flows.items():
        transitions[node_index[destination], node_index[origin]] = passengers
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * transitions / transitions.sum(
        axis=0
    )
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def modularity(links: dict[tuple[int, int], int], community: dict[int, int]) -> float:
    total_weight = sum(links.values())
    volumes = Counter()
    for edge, weight in links.items():
        for node in edge:
            volumes[community[node]] += weight
    internal_weight = sum(
        weight for (u, v), weight in links.items() if community[u] == community[v]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def greedy_modularity(links: dict[tuple[int, int], int]) -> float:
    """Return the modularity after greedily merging communities by largest gain. Ties go to the highest ids."""
    ids = sorted({node for edge in links for node in edge}, reverse=True)
    node_index = {airport: i for i, airport in enumerate(ids)}
    adjacency = np.zeros((len(ids), len(ids)))
    for (u, v), weight in links.items():
        adjacency[node_index[u], node_index[v]] = adjacency[
            node_index[v], node_index[u]
        ] = weight
    adjacency /= adjacency.sum()
    modularity_matrix = adjacency - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )
    score = modularity_matrix.trace()
    while True:
        np.fill_diagonal(modularity_matrix, 0)
        target, source = np.unravel_index(
            modularity_matrix.argmax(), modularity_matrix.shape
        )
        if modularity_matrix[target, source] <= 0:
            return score
        score += 2 * modularity_matrix[target, source]
        modularity_matrix[target] += modularity_matrix[source]
        modularity_matrix[:, target] += modularity_matrix[:, source]
        modularity_matrix[source] = modularity_matrix[:, source] = 0


def link_candidates(folder: str) -> dict[str, list[tuple]]:
    """Return each major carrier's unserved pairs as (airport, airport, score, flown in 2019), highest score first."""
    service_years = defaultdict(lambda: defaultdict(set))
    for row in read_table(folder, "market_data"):
        endpoints = {row["originairportid"], row["destairportid"]} - {None}
        if len(endpoints) == 2 and row["opcarrier"] in ("UA", "WN", "AA", "DL", "AS"):
            service_years[row["opcarrier"]][tuple(sorted(endpoints))].add(row["year"])
    candidates = {}
    for carrier, links in service_years.items():
        degrees = Counter(
            node
            for pair, years in links.items()
            for year in years
            if year < 2019
            for node in pair
        )
        total_degree = degrees.total()
        unserved = [
            pair
            for pair in combinations(sorted(degrees), 2)
            if min(links.get(pair, [2019])) >= 2019
        ]
        scored = [
            (
                a,
                b,
                degrees[a] * degrees[b] / total_degree,
                2019 in links.get((a, b), ()),
            )
            for a, b in unserved
        ]
        candidates[carrier] = sorted(scored, key=lambda candidate: -candidate[2])
    return candidates


def new_link_prediction(folder: str) -> list[tuple]:
    candidates = link_candidates(folder).items()
    return [
        (carrier, rank, *pair)
        for carrier, pairs in candidates
        for rank, pair in enumerate(pairs[:100], 1)
    ]


EXPECTED_ROWS = {
    "load_csv_tree": load_csv_tree,
    "load_csv_tree_inferred": load_csv_tree_inferred,
    "evolve_market_table": evolve_market_table,
    "load_dimension_tables": load_dimension_tables,
    "repair_landing_tree": repair_landing_tree,
    "stream_csv_ingest": stream_csv_ingest,
    "csv_rejects": csv_rejects,
    "scan_zipped_csv": scan_zipped_csv,
    "csv_header_drift": csv_header_drift,
    "csv_type_inference": csv_type_inference,
    "archive_members": archive_members,
    "fetch_and_extract_archives": fetch_and_extract_archives,
    "ingest_survey": ingest_survey,
    "archives_to_graph_links": archives_to_graph_links,
    "new_link_prediction": new_link_prediction,
    "airport_closeness": lambda folder: flat_map_graphs(
        unweighted_graphs(folder), closeness_of
    ),
    "airport_betweenness": lambda folder: flat_map_graphs(
        unweighted_graphs(folder), betweenness_of
    ),
    "core_numbers": lambda folder: flat_map_graphs(unweighted_graphs(folder), cores_of),
    "hub_outage": lambda folder: flat_map_graphs(unweighted_graphs(folder), outages_of),
    "shortest_miles_from_hub": lambda folder: flat_map_graphs(
        weighted_graphs(folder), shortest_of
    ),
    "minimum_spanning_forest": lambda folder: flat_map_graphs(
        weighted_graphs(folder), forest_of
    ),
}
