"""Shared fixtures for the Spark session and test input directories."""

import pytest

from tests.awkward import generate_edge_case_inputs
from tests.support import write_source
from tillroll import Warehouse, build_session
from tillroll.schemas import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def csv_folder(tmp_path):
    """Write five small CSV exports with a few deliberate data quality issues. All personal data is synthetic."""
    records = {
        "sales": (
            "1,1,1/5/2020,1/9/2020,1,0,1,2,VRN\n"
            '1,1,2020-01-05,01/09/2020,1,0,1,2,"VRN"\n'
            "2,1,2/1/2020,,1,0,1,3,VRN"
        ),
        "products": '1,"Pan 9"", deep",Acme,Red,$0.00 ,"$1,299.50",1,1,Küche',
        "customers": "1,Zoë Müller,F,7/3/1979,NA,01234,Süd\n2,Bo Ek,M,unknown,,K1A 0B1,North",
        "stores": "0,Online,Online,,1/2/2025",
        "exchange_rates": "1/5/2020,VRN,0.9\n2020-01-05,VRN,0",
    }
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, spec in TABLES.items():
        header = ",".join(field.header for field in spec.fields)
        (folder / spec.file_name).write_text(
            f"{header}\n{records[name]}\n", spec.encoding
        )
    return folder
