"""Tests for the criteria job, its extension points, and term file and index maintenance."""

import json
import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, substring

from foldscan.functions.text import ascii_key, text_function, word_set_key
from foldscan.plans import terms as plans
from foldscan.plans.tables import Tables
from foldscan.sources.files import AVRO
from foldscan.sources.term_files import TermFiles
from foldscan.terms.cluster_functions import (
    covering_spellings,
    documents_by_function,
    map_clusters,
)
from foldscan.terms.clusters import (
    DOCUMENT_COLUMNS,
    first_reached_documents,
    search_documents,
)
from foldscan.terms.criteria import build_index, document_id, read_index, send_documents
from foldscan.terms.edits import apply_edits, latest_edits, merge_term_files
from foldscan.terms.live_index import LiveIndex, update_index
from foldscan.terms.search_engine import FIELD_MAPPING, repair_index, compute_repairs
from tests.support.comparison import (
    row_multiset,
    get_data_file_mtimes,
    collect_row_multiset,
)
from tests.support.samples import (
    EDIT_SCHEMA,
    TERM_FILE_SCHEMA,
    TERM_TYPES,
    make_edit,
    create_df,
    create_skills_df,
    write_file,
)

# Acceptance test data: three term files and their expected documents.
TERMS_BY_TYPE = {
    "skill": ["Java", "Java", "java", "Jâva"],
    "location": ["paris", "Paris", "Paris", "java", "java"],
    "company": ["JAVA"],
}
EXPECTED_DOCUMENTS = row_multiset(
    (True, "Java", "skill", "java"),
    (False, "java", "skill", "java"),
    (False, "Jâva", "skill", "java"),
    (True, "java", "location", "java"),
    (True, "Paris", "location", "paris"),
    (False, "paris", "location", "paris"),
    (True, "JAVA", "company", "java"),
)


def assign_member_ids(terms: list[str]) -> list[tuple[str, str]]:
    return [(str(member_id), term) for member_id, term in enumerate(terms, start=1)]


@pytest.fixture(scope="module")
def spelling_counts(spark, awkward_tables) -> Counter:
    return collect_row_multiset(Tables(spark, awkward_tables).terms(), "type", "term")


def test_build_index_from_avro_matches_expected_and_is_idempotent(spark, tmp_path):
    paths = [f"{tmp_path}/{name}.avro" for name in TERMS_BY_TYPE]
    index_path = f"{tmp_path}/index"
    for path, terms in zip(paths, TERMS_BY_TYPE.values()):
        create_df(spark, assign_member_ids(terms), TERM_FILE_SCHEMA).write.save(
            path, AVRO
        )
    for _ in range(2):
        build_index(spark, paths, index_path)
        assert collect_row_multiset(read_index(spark, index_path)) == EXPECTED_DOCUMENTS


def test_rerun_overwrites_only_input_types(spark, tmp_path):
    index_path = f"{tmp_path}/index"
    for subdir, name, term in [
        ("old", "skill", "gone"),
        ("old", "city", "stays"),
        ("new", "skill", "new"),
    ]:
        build_index(
            spark,
            [
                write_file(
                    tmp_path / subdir / f"{name}.parquet",
                    [("1", term)],
                    TERM_FILE_SCHEMA,
                )
            ],
            index_path,
        )
    assert collect_row_multiset(
        read_index(spark, index_path), "type", "origin"
    ) == row_multiset(("skill", "new"), ("city", "stays"))


def test_removing_last_term_of_type_deletes_its_rows_and_documents(spark, tmp_path):
    paths = [
        write_file(tmp_path / f"{name}.parquet", [("1", "Java")], TERM_FILE_SCHEMA)
        for name in ("skills", "locations")
    ]
    merged_path = f"{tmp_path}/merged"
    index_path = f"{tmp_path}/index"
    for input_paths, edits in [
        (paths, []),
        (paths[:1], [make_edit(1, 0, "1", "Java", "remove")]),
    ]:
        files = TermFiles(spark, input_paths)
        merge_term_files(
            files,
            create_df(spark, edits, EDIT_SCHEMA),
            merged_path,
            f"{tmp_path}/invalid",
        )
        build_index(
            spark, [f"{merged_path}/type={name}" for name in files.types], index_path
        )
    for df in (spark.read.parquet(merged_path), read_index(spark, index_path)):
        assert collect_row_multiset(df, "type") == row_multiset(("locations",))


def test_repair_deletes_by_id_inserts_missing_documents_and_is_idempotent(
    spark, tmp_path
):
    def read_bulk_lines(step: str) -> list[dict]:
        return [
            json.loads(line)
            for file in tmp_path.glob(f"bulk/step={step}/part-*")
            for line in file.open()
        ]

    injection_term = '{"index":\n"é'
    wrong_flag_df = search_documents(create_skills_df(spark, "go")).select(
        "*", document_id()
    )
    extra_rows = [
        (True, "Go", "skills", "go", "1"),
        (True, "Go", "skills", "go", '"2'),
        (True, "Rex", "pets", "rex", "3"),
    ]
    export_df = wrong_flag_df.union(
        spark.createDataFrame(extra_rows, wrong_flag_df.schema)
    )
    target_df = search_documents(
        create_skills_df(spark, "Go", "Go", "go", injection_term)
    )
    repairs_df = repair_index(export_df, target_df, str(tmp_path)).drop(
        "type", "normalized"
    )
    assert collect_row_multiset(repairs_df) == row_multiset(
        ("Go", 2, 1, False, True),
        ("go", 1, 1, True, False),
        ("Rex", 1, 1, False, None),
        (injection_term, 0, 0, True, True),
    )
    assert (
        read_bulk_lines("mapping") == [FIELD_MAPPING]
        and {"delete": {"_id": "3"}} in read_bulk_lines("delete")
        and len(read_bulk_lines("index")) == 4
    )
    repaired_df = spark.read.parquet(f"{tmp_path}/index")
    assert (
        collect_row_multiset(repaired_df, *DOCUMENT_COLUMNS)
        == collect_row_multiset(target_df)
        and compute_repairs(repaired_df, target_df).isEmpty()
    )


def test_missing_input_file_raises_and_writes_nothing(spark, tmp_path):
    existing_path = write_file(
        tmp_path / "skill.parquet", [("1", "a")], TERM_FILE_SCHEMA
    )
    with pytest.raises(ValueError, match="no such file"):
        build_index(
            spark, [existing_path, f"{tmp_path}/absent.parquet"], f"{tmp_path}/index"
        )
    assert not (tmp_path / "index").exists()


def test_empty_keys_form_one_cluster_and_nulls_are_dropped(spark):
    terms = create_skills_df(spark, "日本", "😀", "😀", " ", None, "a")
    assert collect_row_multiset(
        search_documents(terms), "origin", "preferred"
    ) == row_multiset(("日本", False), ("😀", True), (" ", False), ("a", True))
    assert collect_row_multiset(
        search_documents(terms, drop_empty=True), "origin"
    ) == row_multiset(("a",))


def test_ties_are_broken_by_smallest_code_point(spark):
    documents = search_documents(
        create_skills_df(spark, "a", "A", "a", "A", "b\U0001f600", "b～")
    )
    assert collect_row_multiset(
        documents.filter("preferred"), "origin"
    ) == row_multiset(("A",), ("b～",))


def test_first_reached_documents_match_sequential_replay(spark):
    rng = random.Random(3)
    raw_terms = [
        rng.choice(["a", "A", "á", " a"]) + str(rng.randrange(150)) for _ in range(1200)
    ]
    counts, preferred_by_key = Counter(), {}
    for term in raw_terms:
        counts[term] += 1
        if counts[term] > counts[preferred_by_key.setdefault(ascii_key(term), term)]:
            preferred_by_key[ascii_key(term)] = term

    schema = pa.schema({"moment": pa.int64(), "term": pa.string()})
    terms = create_df(
        spark, rng.sample(list(enumerate(raw_terms)), len(raw_terms)), schema
    ).withColumn("type", lit("skills"))
    assert collect_row_multiset(
        first_reached_documents(terms, "moment").filter("preferred"), "origin"
    ) == row_multiset(*zip(preferred_by_key.values()))


@pytest.mark.parametrize(
    "first_letter",
    [lambda term: substring(term, 1, 1), text_function(lambda term: term[:1])],
)
def test_supports_custom_normalizer(spark, first_letter):
    documents = search_documents(
        create_skills_df(spark, "ant", "ape", "ape", "bee"), first_letter
    )
    assert collect_row_multiset(documents.drop("type")) == row_multiset(
        (False, "ant", "a"), (True, "ape", "a"), (True, "bee", "b")
    )


def test_word_set_clusters_match_brute_force(spark, awkward_tables, spelling_counts):
    clusters = defaultdict(list)
    for (term_type, term), n in spelling_counts.items():
        clusters[term_type, word_set_key(term)].append((-n, term))
    expected = [
        (candidate == min(candidates), candidate[1], *cluster_key)
        for cluster_key, candidates in clusters.items()
        for candidate in candidates
    ]
    assert collect_row_multiset(
        plans.criteria_custom_normalizer(spark, awkward_tables)
    ) == row_multiset(*expected)


def test_fold_loss_report_matches_brute_force(spark, awkward_tables, spelling_counts):
    loss_counts = defaultdict(list)
    for (term_type, term), n in spelling_counts.items():
        for letter in set(unicodedata.normalize("NFD", term)):
            if ord(letter) > 127 and unicodedata.category(letter).startswith("L"):
                loss_counts[term_type, letter, ord(letter)].append(
                    (1, n, 0 if ascii_key(term) else n)
                )
    expected = [
        (*group_key, *map(sum, zip(*counts)))
        for group_key, counts in loss_counts.items()
    ]
    assert collect_row_multiset(
        plans.fold_loss_report(spark, awkward_tables)
    ) == row_multiset(*expected)


def test_cluster_function_receives_full_cluster_across_arrow_batches(spark, configure):
    def summarize_cluster(cluster, spellings):
        if cluster.normalized != "silent":
            yield cluster.normalized, cluster.n_rows, [
                spelling.term for spelling in spellings
            ]

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    terms = create_skills_df(spark, "ab", "aB", "aB", "Ab", "AB", " ab", "silent", "")
    summaries = map_clusters(
        terms, summarize_cluster, "key string, n bigint, spellings array<string>"
    )
    assert collect_row_multiset(summaries) == row_multiset(
        ("ab", 6, ("aB", " ab", "AB", "Ab", "ab")), ("", 1, ("",))
    )


@pytest.mark.parametrize("job", [covering_spellings, documents_by_function])
def test_splitting_large_clusters_preserves_results(spark, job):
    rng = random.Random(9)
    raw_terms = [
        rng.choice(["", "a"]) + chr(0x4E00 + rng.randrange(40)) for _ in range(300)
    ]
    terms = create_skills_df(spark, *raw_terms, "b", "B", "c")
    assert collect_row_multiset(job(terms, piece_size=7)) == collect_row_multiset(
        job(terms)
    )


def test_connector_document_id_is_independent_of_preferred_flag(spark, tmp_path):
    for terms in (["a", "a", "A"], ["a", "A", "A"]):
        send_documents(
            search_documents(create_skills_df(spark, *terms)),
            "json",
            {"path": str(tmp_path)},
        )
    assert sorted(
        collect_row_multiset(
            spark.read.json(str(tmp_path)), "origin", "doc_id"
        ).values()
    ) == [2, 2]


def test_merged_term_files_feed_next_run_and_invalid_edits_are_quarantined(
    spark, tmp_path
):
    path = write_file(
        tmp_path / "skills.parquet",
        [("1", "kept")] * 2 + [("1", "gone"), ("1", "again")] * 2,
        TERM_FILE_SCHEMA,
    )
    valid = [
        make_edit(1, 5, "1", "gone", "remove"),
        make_edit(2, 4, "1", "gone"),
        make_edit(3, 0, "1", "again"),
    ]
    invalid = [
        make_edit(4, 0, "1", "x", "ADD"),
        make_edit(5, 0, "1", "x", "add", "pets"),
        make_edit(6, 0, None, "x"),
    ]
    edits = create_df(spark, (valid + invalid) * 2, EDIT_SCHEMA)

    for output in ("once", "twice"):
        merge_term_files(
            TermFiles(spark, [path]),
            edits,
            f"{tmp_path}/{output}",
            f"{tmp_path}/invalid",
        )
        path = f"{tmp_path}/{output}/type=skills"
        assert collect_row_multiset(
            TermFiles(spark, [path]).merged(), "term"
        ) == row_multiset(("kept",), ("kept",), ("again",))
    quarantined = collect_row_multiset(
        spark.read.parquet(f"{tmp_path}/invalid"), "edit_id", "reason"
    )
    assert quarantined == row_multiset(
        (4, "unknown_op"), (5, "unknown_type"), (6, "missing_id")
    )


def test_incremental_update_matches_full_rebuild_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    tables = Tables(spark, awkward_tables)
    index = LiveIndex(spark, str(tmp_path), shards=2)
    files, edits = tables.term_files(), tables.edits()
    index.load(files.merged())
    update_index(index, files, edits)
    rebuilt_df = search_documents(
        apply_edits(files.merged(), latest_edits(edits, TERM_TYPES))
    )
    assert collect_row_multiset(
        index.documents(), *DOCUMENT_COLUMNS
    ) == collect_row_multiset(rebuilt_df)

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert update_index(LiveIndex(spark, str(tmp_path)), files, edits).isEmpty()
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="has 2 shards"):
        LiveIndex(spark, str(tmp_path), shards=3)
