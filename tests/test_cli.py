"""The command line runs the staged, single-pass and resumed jobs on review files."""

import json
import os
import tempfile

from chisel import cli
from chisel.sources.text_files import read_single_text_file


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    return path


def test_cli_modes_give_the_same_report(spark, scratch, capsys):
    inputs = tempfile.mkdtemp(prefix="reviews-")
    # Made-up reviews for the test, with one broken line.
    _write(inputs, "a/1.json", [json.dumps({"category": "Books", "reviewText": "plot twist"}),
                                json.dumps({"category": "Music", "reviewText": "loud drums"}),
                                '{"category": "Music"'])
    _write(inputs, "b/2.json", [json.dumps({"category": "Books", "reviewText": "slow plot"})])
    stop = _write(tempfile.mkdtemp(prefix="stop-"), "stop.txt", ["The", " slow "])
    staged, single = f"{scratch}/staged", f"{scratch}/single"
    assert cli.main([inputs, staged, "--stopwords", stop], spark=spark) == 0
    printed = capsys.readouterr().out
    assert "documents: 3  categories: 2" in printed
    work = next(line.split(": ", 1)[1] for line in printed.splitlines()
                if line.startswith("work folder: "))
    assert cli.main([inputs, single, "--stopwords", stop, "--single-pass"], spark=spark) == 0
    assert cli.main([inputs, staged, "--stopwords", stop, "--resume", work], spark=spark) == 0
    lines = [r.line for r in read_single_text_file(spark, staged).orderBy("line_no").collect()]
    assert lines == [r.line for r in read_single_text_file(spark, single).orderBy("line_no").collect()]
    assert lines == ["Books plot:3.0000 twist:0.7500", "Music drums:3.0000 loud:3.0000",
                     "drums loud plot twist"]
