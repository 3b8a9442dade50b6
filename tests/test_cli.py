"""The command line finds every job and saves a result to a new folder."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from txn_digest.__main__ import jobs, main


def test_every_job_is_reachable():
    found = jobs()
    assert {"weekly_outbox_run", "report_files_to_outbox", "sip_registry_stream",
            "client_identity_groups", "account_export_health"} <= set(found)
    assert len(found) >= 73


def test_save_writes_a_new_folder_and_refuses_an_existing_one(spark, scratch):
    target = os.path.join(scratch, "list")
    args = ["lumpsum_investor_list", "--root", data_dir("sf0.001"),
            "--as-of", "2024-04-15T10:30:00", "--save", target]
    main(args)
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(Exception):
        main(args)
