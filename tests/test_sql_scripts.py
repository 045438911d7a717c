"""Tables loaded from INSERT scripts, which are made up for the tests."""

from __future__ import annotations

import pytest

from estatelens.sources.sql_scripts import read_script

SCRIPT = """-- Agents; it's a note (with brackets
CREATE TABLE agents (agent_id INTEGER PRIMARY KEY, agent_name VARCHAR(40) NOT NULL, job_title TEXT, phone TEXT);
CREATE TABLE listings (listing_id INTEGER PRIMARY KEY, agent_id INT, title TEXT, price DECIMAL(18,2), city TEXT,
  district TEXT, neighborhood TEXT, property_type TEXT, gross_m2 INT, net_m2 INT, rooms TEXT, active INT DEFAULT 1);
INSERT INTO agents (agent_name, phone) VALUES
('Ada', '1'), -- first, the agent's own line
('O''Neil; (sales)', NULL),
('-- no comment
 INSERT INTO agents (agent_name) VALUES (''x'');
', '');
CREATE TRIGGER note AFTER UPDATE ON agents
BEGIN
  INSERT INTO agents (agent_name) VALUES ('from a trigger');
  INSERT INTO agents (agent_name) VALUES ('again', 'x');
END;
insert into agents VALUES (10, '  Çağ  ', 'null', 'NULL');
INSERT INTO agents (agent_id, agent_name) VALUES (7 , 'Low');INSERT INTO agents (agent_name) VALUES ('Next');
INSERT INTO listings (listing_id, title, price, gross_m2) VALUES (3, '', 12.50, 90 ), (4, '''', 0, NULL);
INSERT INTO listings (listing_id, title, price, active) VALUES (5, 'gone', 7, 0)
"""
AGENTS = [
    (1, "Ada", None, "1"), (2, "O'Neil; (sales)", None, None),
    (3, "-- no comment\n INSERT INTO agents (agent_name) VALUES ('x');\n", None, ""),
    (7, "Low", None, None), (10, "  Çağ  ", "null", "NULL"), (11, "Next", None, None)]
LISTINGS = [(3, "", 12.5, 90, True), (4, "'", 0.0, None, True), (5, "gone", 7.0, None, False)]


def rows_of(spark, path):
    tables = read_script(spark, str(path), ("agents", "listings"))
    agents = sorted(tuple(r) for r in tables["agents"].collect())
    return agents, sorted((r.listing_id, r.title, float(r.price), r.gross_m2, r.active) for r in tables["listings"].collect())


@pytest.mark.parametrize("split_bytes", [None, 97, 16])
def test_script_in_splits_of_any_size(spark, tmp_path, split_bytes):
    path = tmp_path / "script.sql"
    path.write_text(SCRIPT, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        assert rows_of(spark, path) == (AGENTS, LISTINGS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_other_names_and_faults(spark, tmp_path):
    path = tmp_path / "script.sql"
    path.write_text("INSERT INTO Staff (FullName, Tel) VALUES ('Ada', '1');")
    loaded = read_script(spark, str(path), ("agents",), {"Staff": "agents", "FullName": "agent_name", "Tel": "phone"})
    assert [tuple(r) for r in loaded["agents"].collect()] == [(1, "Ada", None, "1")]
    path.write_text("INSERT INTO agents (agent_name) VALUES ('Ada);")
    with pytest.raises(ValueError, match="inside quotes"):
        read_script(spark, str(path), ("agents",))
