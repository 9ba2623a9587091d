import pytest

from lotline.functions.keys import permit_key, site_key
from lotline.sources.schemas import ADDRESS_SITE, BASE_PERMIT, PERMIT_ADDRESS
from tests.support import make_df, permit, site


@pytest.mark.parametrize(
    ("fields", "key"),
    [
        ({}, "12-OAK-TOWN32001"),
        ({"pre_dir": " N ", "post_dir": "E"}, "12--NOAK--ETOWN32001"),
        ({"pre_dir": "   "}, "12-OAK-TOWN32001"),
        ({"pre_dir": "\t"}, "12--\tOAK-TOWN32001"),
        ({"street": "OAK ", "zip": " 32001"}, "12-OAK -TOWN 32001"),
        ({"zip": None}, "12-OAK-TOWN99999"),
        ({"zip": " "}, "12-OAK-TOWN99999"),
        (dict.fromkeys(PERMIT_ADDRESS), "--99999"),
    ],
)
def test_permit_key(spark, fields, key):
    assert (
        make_df(spark, BASE_PERMIT, [permit(1, **fields)])
        .select(permit_key())
        .first()
        .lookup_key
        == key
    )


@pytest.mark.parametrize(
    ("fields", "key"),
    [
        ({}, "12-OAK-TOWN32001"),
        ({"pre_dir": " N ", "suffix_dir": "E"}, "12--NOAK--ETOWN32001"),
        ({"unit": "B", "pre_dir": "N"}, "12--B-NOAK-TOWN32001"),
        ({"unit": "N"}, "12--NOAK-TOWN32001"),
        ({"zip": ""}, "12-OAK-TOWN"),
        ({"community": "😀" * 60}, f"12-OAK-{'😀' * 50}32001"),
        *(({name: None}, None) for name in ("house", "street", "community", "zip")),
    ],
)
def test_site_key(spark, fields, key):
    assert (
        make_df(spark, ADDRESS_SITE, [site(1, **fields)])
        .select(site_key())
        .first()
        .lookup_key
        == key
    )


def test_default_zip_is_configurable(spark):
    permits_df = make_df(spark, BASE_PERMIT, [permit(1, zip=None)])
    assert (
        permits_df.select(permit_key(default_zip="00000")).first().lookup_key
        == "12-OAK-TOWN00000"
    )
