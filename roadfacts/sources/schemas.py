"""Declared schemas of the three entities and the small tables.

Fields bind by position, so the order of every list below is part of the
format: it is the column order of the extracts and of the delivery files.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_H = T.ShortType()
_I = T.IntegerType()

# Accident extract: 32 columns in delivery order.
ACCIDENT_COLUMNS = [
    ("Accident_Index", _S),
    ("Location_Easting_OSGR", _S),
    ("Location_Northing_OSGR", _S),
    ("Longitude", _S),
    ("Latitude", _S),
    ("Police_Force_Code", _H),
    ("Accident_Severity_Code", _S),
    ("Number_of_Vehicles", _H),
    ("Number_of_Casualties", _H),
    ("Date_Of_Accident", _S),
    ("Day_of_Week_Code", _H),
    ("Time_Of_Accident", _S),
    ("Local_Authority_District_Code", _H),
    ("Local_Authority_Highway_Code", _S),
    ("First_Road_Class_Code", _H),
    ("First_Road_Number", _S),
    ("Road_Type_Code", _H),
    ("Speed_limit", _I),
    ("Junction_Detail_Code", _H),
    ("Junction_Control_Code", _H),
    ("Second_Road_Class_Code", _H),
    ("Second_Road_Number", _S),
    ("Pedestrian_Crossing_Human_Control_Code", _H),
    ("Pedestrian_Crossing_Physical_Facilities_Code", _H),
    ("Light_Conditions_Code", _H),
    ("Weather_Conditions_Code", _H),
    ("Road_Surface_Conditions_Code", _H),
    ("Special_Conditions_at_Site_Code", _H),
    ("Carriageway_Hazards_Code", _H),
    ("Urban_or_Rural_Area_Code", _H),
    ("Did_Police_Officer_Attend_Scene_of_Accident_Code", _H),
    ("LSOA_of_Accident_Location", _S),
]

# Vehicle extract: 22 columns in delivery order.
VEHICLE_COLUMNS = [
    ("Accident_Index", _S),
    ("Vehicle_Reference_Code", _H),
    ("Vehicle_Type_Code", _H),
    ("Towing_and_Articulation_Code", _H),
    ("Vehicle_Manoeuvre_Code", _H),
    ("Vehicle_Location_Restricted_Lane_Code", _H),
    ("Junction_Location_Code", _H),
    ("Skidding_and_Overturning_Code", _H),
    ("Hit_Object_in_Carriageway_Code", _H),
    ("Vehicle_Leaving_Carriageway_Code", _H),
    ("Hit_Object_off_Carriageway_Code", _H),
    ("First_Point_of_Impact_Code", _H),
    ("Was_Vehicle_Left_Hand_Drive_Code", _H),
    ("Journey_Purpose_of_Driver_Code", _H),
    ("Sex_of_Driver_Code", _H),
    ("Age_of_Driver", _H),
    ("Age_Band_of_Driver_Code", _H),
    ("Engine_Capacity_CC", _I),
    ("Propulsion_Code", _H),
    ("Age_of_Vehicle", _H),
    ("Driver_IMD_Decile_Code", _H),
    ("Driver_Home_Area_Type_Code", _H),
]

# Casualty extract: 15 columns in delivery order.
CASUALTY_COLUMNS = [
    ("Accident_Index", _S),
    ("Vehicle_Reference", _S),
    ("Casualty_Reference", _S),
    ("Casualty_Class_Code", _H),
    ("Sex_of_Casualty_Code", _H),
    ("Age_of_Casualty_Code", _H),
    ("Age_Band_of_Casualty", _H),
    ("Casualty_Severity_Code", _H),
    ("Pedestrian_Location_Code", _H),
    ("Pedestrian_Movement_Code", _H),
    ("Car_Passenger_Code", _H),
    ("Bus_or_Coach_Passenger_Code", _H),
    ("Pedestrian_Road_Maintenance_Worker_Code", _H),
    ("Casualty_Type_Code", _H),
    ("Casualty_Home_Area_Type_Code", _H),
]

CODE_LIST_COLUMNS = [("Type_Code", _H), ("Type", _S)]
PARAMETER_COLUMNS = [("Field", _S), ("FieldValue", _S)]

# The three columns that stamp a stored row with the day it was loaded.
INGEST_COLUMNS = ["IngestYear", "IngestMonth", "IngestDay"]


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


ACCIDENTS = struct(ACCIDENT_COLUMNS)
VEHICLES = struct(VEHICLE_COLUMNS)
CASUALTIES = struct(CASUALTY_COLUMNS)
CODE_LIST = struct(CODE_LIST_COLUMNS)
PARAMETERS = struct(PARAMETER_COLUMNS)

ENTITY_SCHEMAS = {
    "accidents": ACCIDENTS,
    "vehicles": VEHICLES,
    "casualties": CASUALTIES,
}

# Natural key of each entity, as the joins use it.
ENTITY_KEYS = {
    "accidents": ["Accident_Index"],
    "vehicles": ["Accident_Index", "Vehicle_Reference_Code"],
    "casualties": ["Accident_Index", "Vehicle_Reference", "Casualty_Reference"],
}


def with_ingest(schema: T.StructType) -> T.StructType:
    """The stored form of an entity: its columns plus the ingest-day stamp."""
    return T.StructType(list(schema.fields) + [T.StructField(c, _S, True) for c in INGEST_COLUMNS])
