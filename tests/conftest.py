import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_ROOT = os.environ["TEST_DATA_DIR"]

# Eight invented passengers with edge cases, made up for the tests: a doubled
# quote, a name with a second comma, a name without a comma, a trailing comma,
# a NULL name, NA and empty fields, a fare of 0 and a ticket ending in '/'.
EDGE_CSV = '''passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked
1,0,3,"Arden, Mr. Tom",male,20,1,0,A/5 100,10,,S
2,1,1,"Brill, Mrs. Ada (""Addie"")",female,40,1,0,PC 200,90,C85,C
3,1,3,"Corwin, Miss. Eve",female,,0,0,ST/O/2 300,20,,S
4,1,1,"Dunn, Mrs. Ivy, Sr.",female,30,1,0,400,50,C123,C
5,0,3,Ellery,male,0.5,0,0,500,0,,
6,0,3,"Frost,",male,NA,0,0,600/,,,Q
7,0,2,,male,60.5,0,2,,30,E46,S
8,,2,"Hale, Master. Kit",male,10,3,1,800,40,,C
'''

EDGE_SCHEMA = ("passenger_id BIGINT, survived INT, pclass INT, name STRING, sex STRING, age DOUBLE, "
               "sibsp INT, parch INT, ticket STRING, fare DOUBLE, cabin STRING, embarked STRING")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return DATA_ROOT


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def edge(spark, tmp_path_factory):
    """The eight edge-case passengers, read from CSV as the library reads it."""
    from tidewater.sources.csv import read_csv_folder
    folder = tmp_path_factory.mktemp("edge")
    (folder / "edge.csv").write_text(EDGE_CSV)
    return read_csv_folder(spark, str(folder), EDGE_SCHEMA, na_values=["NA"]).cache()
