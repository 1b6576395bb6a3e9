"""Profile the structure of JSON documents to detect schema drift in the feed."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Objects whose keys are data rather than field names. Their keys are collapsed to `*` in paths.
DYNAMIC_KEY_PATHS = ("info.players",)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_paths(raw_df: DataFrame) -> DataFrame:
    """Count occurrences and documents for each combination of path and JSON type.

    No built-in function traverses arbitrarily nested JSON, so each task walks its own documents
    in Python. Only the partial counts are shuffled.
    """

    def count_values(document: dict) -> Counter:
        counts = Counter()
        stack = [(key, [value]) for key, value in document.items()]
        while stack:
            path, values = stack.pop()
            type_counts = Counter(map(type, values))
            for value_type, count in type_counts.items():
                counts[path, _JSON_TYPES[value_type]] += count
            if list in type_counts:
                lists = (value for value in values if type(value) is list)
                stack.append((f"{path}[]", [item for items in lists for item in items]))
            if dict in type_counts:
                values_by_key = {}
                for obj in (value for value in values if type(value) is dict):
                    for key, child in obj.items():
                        values_by_key.setdefault(key, []).append(child)
                for key, children in values_by_key.items():
                    stack.append(
                        (
                            f"{path}.{'*' if path in DYNAMIC_KEY_PATHS else key}",
                            children,
                        )
                    )
        return counts

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, document_counts = Counter(), Counter()
            for content in batch.column("content"):
                counts = count_values(json.loads(content.as_py()))
                occurrences.update(counts)
                document_counts.update(counts.keys())
            if occurrences:
                yield pa.RecordBatch.from_pydict(
                    {
                        # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
                        "path": [
                            path.encode(errors="replace").decode()
                            for path, _ in occurrences
                        ],
                        "json_type": [json_type for _, json_type in occurrences],
                        "occurrences": list(occurrences.values()),
                        "documents": [document_counts[key] for key in occurrences],
                    }
                )

    return (
        raw_df.select("content")
        .mapInArrow(
            profile_batches,
            "path string, json_type string, occurrences long, documents long",
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
        )
    )
