"""End-to-end CLI tests, from ingesting landed pages to exporting and re-importing the archive."""

import json

import pytest

from barvault.cli import main
from barvault.sources.vault import Vault
from tests.builders import DAY, MINUTE, bar, body, write_landed_page, values
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("barvault.cli.get_session", lambda: spark)

    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_vault_lifecycle_end_to_end(spark, run, tmp_path):
    vault_dir, copy_dir, landing_dir, export_dir = (
        tmp_path / name for name in ("vault", "copy", "landing", "export")
    )
    write_landed_page(
        tmp_path,
        "settings.txt",
        f"--pages={landing_dir}\n--symbols\nAAA\nBBB\n--derived-intervals\n1h\n",
    )
    settings_arg = f"@{tmp_path / 'settings.txt'}"

    write_landed_page(landing_dir, "AAA/1m/1.json", body([bar(0), bar(MINUTE)]))
    write_landed_page(landing_dir, "OTHER/1m/2.json", body([bar(0)]))
    build_result = run("build", vault_dir, settings_arg)
    assert (
        build_result["base_rows_written"],
        build_result["rows_written"],
        build_result["resumed"],
    ) == (2, 3, False)
    write_landed_page(
        landing_dir, "AAA/1m/3.json", body([bar(2 * MINUTE), bar(3 * MINUTE)])
    )
    assert (
        run("update", vault_dir, settings_arg, "--backfill-pages", 1, "--page-size", 1)[
            "base_rows_written"
        ]
        == 1
    )
    assert [
        run("follow", vault_dir, settings_arg)["micro_batches"] for _ in range(2)
    ] == [1, 0]
    assert run("derive", vault_dir, "--derived-intervals", "1d") == {
        "derived_rows_written": 1
    }
    path_args = ("--pages", landing_dir, "--output", tmp_path / "requests")
    requests_result = run(
        "requests",
        vault_dir,
        *path_args,
        "--now-ms",
        9 * DAY,
        "--symbols",
        "AAA",
        "BBB",
    )
    assert requests_result == {"requests": 2 * 5 + 2 + 1}
    assert run("abandon", vault_dir, "--reason", "none is open") == {
        "abandoned_run": None
    }

    assert run("export", vault_dir, "--folder", export_dir) == {
        "files": 3,
        "state_written": True,
    }
    assert run("export", vault_dir, "--folder", export_dir) == {
        "files": 0,
        "state_written": False,
    }
    assert run("import", copy_dir, "--folder", export_dir) == {"rows_written": 6}
    original = Vault.at(spark, str(vault_dir))
    imported = Vault.at(spark, str(copy_dir))
    assert_same_rows(imported.bars.read(), original.bars.read())
    assert values(imported.bars.read(intervals=["1h", "1d"]), "volume") == [4.0, 4.0]
    assert_same_rows(imported.state.read(), original.state.read())
    write_landed_page(
        tmp_path, "state.json", '{"pairs": {"AAA:1m": {"backfill_cursor_ms": 9}}}'
    )
    run(
        "import",
        copy_dir,
        "--folder",
        export_dir / "data",
        "--state-file",
        tmp_path / "state.json",
    )
    assert values(imported.state.read(), "backfill_cursor_ms") == [9]


def test_invalid_settings_exit_before_running_command(run, capsys, tmp_path):
    with pytest.raises(SystemExit):
        run("derive", tmp_path / "vault", "--derived-intervals", "15m")
    assert "cannot derive" in capsys.readouterr().err
