"""Declared schemas of the property, mall-customer and flower tables.

Reading with a declared schema skips schema inference (a footer read per file on
the driver) and fails fast when a file does not have the expected types.
"""

SCHEMAS: dict[str, str] = {
    "predictions_2017": (
        "id bigint, parcelid bigint, logerror double, transactiondate date"
    ),
    "properties_2017": (
        "id bigint, parcelid bigint, airconditioningtypeid bigint, "
        "architecturalstyletypeid bigint, basementsqft double, bathroomcnt double, "
        "bedroomcnt double, buildingclasstypeid bigint, buildingqualitytypeid bigint, "
        "calculatedbathnbr double, decktypeid bigint, finishedfloor1squarefeet double, "
        "calculatedfinishedsquarefeet double, finishedsquarefeet12 double, "
        "finishedsquarefeet13 double, finishedsquarefeet15 double, finishedsquarefeet50 double, "
        "finishedsquarefeet6 double, fips double, fireplacecnt double, fullbathcnt double, "
        "garagecarcnt double, garagetotalsqft double, hashottuborspa double, "
        "heatingorsystemtypeid bigint, latitude double, longitude double, "
        "lotsizesquarefeet double, poolcnt double, poolsizesum double, pooltypeid10 bigint, "
        "pooltypeid2 bigint, pooltypeid7 bigint, propertycountylandusecode string, "
        "propertylandusetypeid bigint, propertyzoningdesc string, rawcensustractandblock double, "
        "regionidcity double, regionidcounty double, regionidneighborhood double, "
        "regionidzip double, roomcnt double, storytypeid bigint, threequarterbathnbr double, "
        "typeconstructiontypeid bigint, unitcnt double, yardbuildingsqft17 double, "
        "yardbuildingsqft26 double, yearbuilt double, numberofstories double, "
        "fireplaceflag double, structuretaxvaluedollarcnt double, taxvaluedollarcnt double, "
        "assessmentyear double, landtaxvaluedollarcnt double, taxamount double, "
        "taxdelinquencyflag string, taxdelinquencyyear double, censustractandblock double"
    ),
    "airconditioningtype": (
        "airconditioningtypeid bigint, airconditioningdesc string"
    ),
    "architecturalstyletype": (
        "architecturalstyletypeid bigint, architecturalstyledesc string"
    ),
    "buildingclasstype": (
        "buildingclasstypeid bigint, buildingclassdesc string"
    ),
    "heatingorsystemtype": (
        "heatingorsystemtypeid bigint, heatingorsystemdesc string"
    ),
    "propertylandusetype": (
        "propertylandusetypeid bigint, propertylandusedesc string"
    ),
    "storytype": (
        "storytypeid bigint, storydesc string"
    ),
    "typeconstructiontype": (
        "typeconstructiontypeid bigint, typeconstructiondesc string"
    ),
    "mall_customers": (
        "customer_id bigint, gender string, age bigint, annual_income bigint, "
        "spending_score bigint"
    ),
    "measurements": (
        "measurement_id bigint, species_id bigint, sepal_length double, sepal_width double, "
        "petal_length double, petal_width double"
    ),
    "species": (
        "species_id bigint, species_name string"
    ),
}
