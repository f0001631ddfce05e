"""Default weights for the congestion impact score."""

# How much an offence obstructs traffic, from 5 (lane blocked) to 1. The misspellings match the
# official labels. Unlisted offences, such as a defective number plate, have severity 0.
OFFENCE_SEVERITIES = {
    "DOUBLE PARKING": 5,
    "PARKING OPPOSITE TO ANOTHER PARKED VEHICLE": 5,
    "AGAINST ONE WAY/NO ENTRY": 5,
    "PARKING IN A MAIN ROAD": 4,
    "PARKING NEAR ROAD CROSSING": 4,
    "PARKING NEAR TRAFFIC LIGHT OR ZEBRA CROSS": 4,
    "VIOLATING LANE DISIPLINE": 4,
    "JUMPING TRAFFIC SIGNAL": 4,
    "OBSTRUCTING DRIVER": 4,
    "WRONG PARKING": 3,
    "PARKING NEAR BUSTOP/SCHOOL/HOSPITAL ETC": 3,
    "PARKING OTHER THAN BUS STOP": 3,
    "STOPING ON WHITE/STOP LINE": 3,
    "H T V PROHIBITED": 3,
    "NO PARKING": 2,
    "U TURN PROHIBITED": 2,
    "CARRYING LENGHTY MATERIAL": 2,
    "PARKING ON FOOTPATH": 1,
}

# Road space occupied by each vehicle type, relative to a two-wheeler.
VEHICLE_FOOTPRINTS = {
    "SCOOTER": 1.0,
    "MOTOR CYCLE": 1.0,
    "MOPED": 1.0,
    "CAR": 1.5,
    "JEEP": 1.5,
    "OTHERS": 1.5,
    "PASSENGER AUTO": 1.6,
    "VAN": 1.8,
    "MAXI-CAB": 1.8,
    "GOODS AUTO": 1.8,
    "TEMPO": 2.0,
    "SCHOOL VEHICLE": 2.0,
    "MINI LORRY": 2.2,
    "TRACTOR": 2.2,
    "LGV": 2.5,
    "TANKER": 2.8,
    "HGV": 3.0,
    "LORRY/GOODS VEHICLE": 3.0,
    "PRIVATE BUS": 3.0,
    "BUS (BMTC/KSRTC)": 3.0,
    "TOURIST BUS": 3.0,
    "FACTORY BUS": 3.0,
}
DEFAULT_FOOTPRINT = 1.5

# Relative traffic volume. Each weight applies from its start hour until the next listed hour.
TRAFFIC_WEIGHT_BY_START_HOUR = {0: 0.6, 7: 2.5, 11: 1.8, 17: 2.5, 20: 1.2, 23: 0.6}
