"""Session helpers: checkpoint folder and shipping the package to workers."""

import glob
import tempfile
import zipfile

import roadwatch.session as session
from roadwatch.session import ensure_checkpoint_dir, ship_package


def _archives():
    return set(glob.glob(f"{tempfile.gettempdir()}/roadwatch-pyfiles-*/roadwatch.zip"))


def test_checkpoint_folder_is_known(spark):
    assert ensure_checkpoint_dir(spark)


def test_package_ships_once_per_application(spark):
    session._SHIPPED.discard(spark.sparkContext.applicationId)
    before = _archives()
    ship_package(spark)
    ship_package(spark)
    made = _archives() - before
    assert len(made) == 1
    names = zipfile.ZipFile(made.pop()).namelist()
    assert "roadwatch/__init__.py" in names and "roadwatch/streaming/store.py" in names
