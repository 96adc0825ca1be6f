"""Where a stream keeps its state: one folder for each generation of its input.

A file stream skips every file name it has seen, so a replaced file would never be read
again.  The files that a generation has consumed are therefore recorded with their size and
time: while they are all unchanged the state goes on (new files are added to it), and when
one is gone or different a new generation starts from nothing.
"""

import json

from pyspark.sql import SparkSession

MANIFEST = "inputs.json"


def _listed(fs, path) -> dict[str, list[int]]:
    found, files = {}, fs.listFiles(path, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return found


def open_generation(spark: SparkSession, root: str, input_path: str) -> str:
    """The state folder under ``root`` for the input as it is now."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source = new_path(input_path)
    now = _listed(source.getFileSystem(hadoop), source)
    base = new_path(root)
    fs = base.getFileSystem(hadoop)
    made = fs.globStatus(new_path(base, f"generation-*/{MANIFEST}")) or []
    generation = max((int(s.getPath().getParent().getName().rpartition("-")[2]) for s in made), default=0)
    if generation:
        stream = fs.open(new_path(f"{root}/generation-{generation}/{MANIFEST}"))
        try:
            seen = json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()
        if any(now.get(name) != was for name, was in seen.items()):
            generation += 1
    folder = f"{root}/generation-{generation or 1}"
    out = fs.create(new_path(f"{folder}/{MANIFEST}"), True)
    try:
        out.write(bytearray(json.dumps(now).encode()))
    finally:
        out.close()
    return folder
