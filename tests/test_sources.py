"""Tests for file sources. All corrupt files and email messages are synthetic."""

import json

import pytest

from remitmill import filesystem
from remitmill.sources import files
from remitmill.sources.structures import read_structures
from tests.support import read_json_records, write_files, collect_sorted_rows


def read_unreadable_files_report(folder):
    return {
        record["relative_path"]: record
        for record in read_json_records(folder.current("unreadable_files"))
    }


def test_read_texts_is_recursive_and_preserves_content(spark, tmp_path):
    text = "\ufeff one\r\ntwo 😀\n\n"
    root = write_files(
        tmp_path / "my 100% inbox",
        {"7.txt": b"top", "é b/c=1/-8.txt": text.encode(), "index.log": b"x"},
    )
    assert collect_sorted_rows(
        files.read_texts(spark, root + "/", files.id_from_name())
    ) == [
        (-8, "é b/c=1/-8.txt", len(text.encode()), text),
        (7, "7.txt", 3, "top"),
    ]


def test_single_file_is_read_by_literal_path_regardless_of_extension(spark, tmp_path):
    root = write_files(
        tmp_path, {"advice [1].text": b"wanted", "advice 1.text": b"other"}
    )
    texts_df = files.read_texts(spark, f"{root}/advice [1].text")
    assert collect_sorted_rows(texts_df, "relative_path", "text") == [
        ("advice [1].text", "wanted")
    ]
    with pytest.raises(FileNotFoundError):
        files.read_texts(spark, f"{root}/absent")


def test_empty_folder_returns_empty_dataframe_with_expected_columns(spark, tmp_path):
    texts_df = files.read_texts(spark, str(tmp_path))
    assert (texts_df.columns, texts_df.count()) == (
        ["doc_id", "relative_path", "size_bytes", "text"],
        0,
    )


def test_every_listed_file_is_either_read_or_reported(spark, tmp_path, folder):
    readable_files = {
        "a.txt": b"a",
        "_b.txt": b"b",
        "_may/c.txt": b"c",
        ".old/.d:1.TXT": b"caf\xe9",
    }
    unreadable_files = {"zero.txt": b"", "large.txt": b"x" * 101, "gone.txt": b"soon"}
    listing = files.FileListing.of(
        write_files(tmp_path / "in", readable_files | unreadable_files), ".txt", folder
    )
    (tmp_path / "in" / "gone.txt").unlink()
    scanned_df = listing.read(folder, largest_bytes=100)
    assert collect_sorted_rows(
        files.filter_readable_files(scanned_df, folder), "relative_path", "content"
    ) == sorted(readable_files.items())
    assert collect_sorted_rows(
        spark.read.parquet(folder.current("files")), "relative_path"
    ) == [("_may/c.txt",), ("a.txt",)]
    assert {
        path: record["read_error"].split(":")[0]
        for path, record in read_unreadable_files_report(folder).items()
    } == {
        "zero.txt": "The file is empty.",
        "large.txt": "The file has more than 100 bytes.",
        "gone.txt": "The file can't be read",
    }


def test_reads_files_from_hadoop_viewfs_mount(spark, tmp_path, folder):
    structure = {"doc_id": 1, "table_data": {"financial_entries": [{"Amount": "5"}]}}
    contents = {
        "a b/1.txt": b"one",
        "_2.txt": b"two",
        "3.txt": b"",
        "4.txt": b"too long",
    }
    contents |= {
        "a b/indented.json": json.dumps(structure, indent=1).encode(),
        "line.json": b'{"doc_id": 2}',
    }
    write_files(tmp_path / "in", contents)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.advices.link./inbox", (tmp_path / "in").as_uri()
    )

    texts_df = files.read_texts(
        spark, "viewfs://advices/inbox", folder=folder, largest_bytes=5
    )
    assert collect_sorted_rows(texts_df, "relative_path", "text") == [
        ("_2.txt", "two"),
        ("a b/1.txt", "one"),
    ]
    assert set(read_unreadable_files_report(folder)) == {"3.txt", "4.txt"}
    assert collect_sorted_rows(
        read_structures("viewfs://advices/inbox", folder), "doc_id"
    ) == [(1,), (2,)]
    assert read_unreadable_files_report(folder) == {}


def test_listing_error_is_reported_without_skipping_other_folders(
    spark, tmp_path, folder, monkeypatch
):
    def fake_list_entries(session, path):
        if path.endswith("locked"):
            raise OSError("permission denied")
        return original_list_entries(session, path)

    original_list_entries = filesystem.list_entries
    monkeypatch.setattr(filesystem, "list_entries", fake_list_entries)
    root = write_files(
        tmp_path / "in",
        {
            "1.txt": b"1",
            "a/locked/2.txt": b"2",
            "a/open/3.txt": b"3",
            "b/c/4.txt": b"4",
        },
    )
    assert collect_sorted_rows(
        files.read_texts(spark, root, folder=folder), "text"
    ) == [("1",), ("3",), ("4",)]
    assert set(read_unreadable_files_report(folder)) == {"a/locked"}


@pytest.mark.parametrize(
    ("mount", "ending"), [(None, ", é:\n.txt"), ("viewfs://many/inbox", ", é\n.txt")]
)
def test_large_listing_avoids_per_entry_py4j_calls(
    spark, tmp_path, monkeypatch, mount, ending
):
    def spy_send_command(*args, **kwargs):
        calls.append(args)
        return original_send_command(*args, **kwargs)

    contents = {f"{number}{ending}": b"x" * (number % 5) for number in range(1_000)}
    root = write_files(tmp_path / "in", contents | {"_below/1.txt": b"1"})
    if mount:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.many.link./inbox", (tmp_path / "in").as_uri()
        )
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command
    monkeypatch.setattr(client, "send_command", spy_send_command)

    entries = filesystem.list_entries(spark, mount or root)
    assert sorted(entries) == sorted(
        [("_below", None), *((name, len(data)) for name, data in contents.items())]
    )
    assert sum(command.startswith("c\n") for command, *_ in calls) < 100


def test_many_small_files_are_read_in_few_tasks(spark, tmp_path, folder):
    parallelism = spark.sparkContext.defaultParallelism
    root = write_files(
        tmp_path / "in",
        {f"{number}.txt": b"%d" % number for number in range(100 * parallelism)},
    )
    texts_df = files.read_texts(spark, root, files.id_from_name(), folder)
    assert collect_sorted_rows(texts_df, "doc_id", "text") == [
        (number, str(number)) for number in range(100 * parallelism)
    ]
    assert (
        len(spark.read.parquet(folder.current("files")).inputFiles()) <= parallelism + 1
    )


def test_read_structures_handles_all_json_layouts_and_isolates_corrupt_lines(
    spark, tmp_path, folder
):
    def make_structure(doc_id):
        return {
            "doc_id": doc_id,
            "table_data": {
                "financial_entries": [{"Amount": "1000.00", "Note": "}\n{"}]
            },
        }

    contents = {
        "a+b é/lines.json": f"{json.dumps(make_structure(1))}\r\n{json.dumps(make_structure(2))}\n",
        "indented.json": json.dumps(make_structure(3), indent=2),
        "array.json": f"[\n{json.dumps(make_structure(4))},\n{json.dumps(make_structure(5))}\n]",
        "_one_line.json": json.dumps([make_structure(6), make_structure(7)]),
        "too_large_to_read_whole.json": "\n".join(
            json.dumps(make_structure(doc_id)) for doc_id in range(8, 109)
        )[:-9],
        "prose.json": "Sorry.\nNo.",
    }
    structures_df = read_structures(
        write_files(
            tmp_path / "in [1]",
            {name: text.encode() for name, text in contents.items()},
        ),
        folder,
        1_000,
    )
    expected_entries = make_structure(0)["table_data"]["financial_entries"]
    assert collect_sorted_rows(structures_df, "doc_id", "financial_entries") == [
        (doc_id, expected_entries) for doc_id in range(1, 108)
    ]
    assert {
        path: record["bad_lines"]
        for path, record in read_unreadable_files_report(folder).items()
    } == {
        "too_large_to_read_whole.json": 1,
        "prose.json": 2,
    }
