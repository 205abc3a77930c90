-- Silver arrivals: six codes decoded by inner joins (numeric facts against the
-- code read as a number, text facts by exact text), port label split into city
-- and state, day numbers since 1960-01-01 turned into dates.
WITH lookups AS (
    {lookup_entries}
)
SELECT a.cicid, a.i94yr, a.i94mon, a.i94cit, a.i94res, a.i94port,
       DATE '1960-01-01' + TRY_CAST(trunc(a.arrdate) AS INTEGER) AS arrdate,
       a.i94mode, a.i94addr,
       DATE '1960-01-01' + TRY_CAST(trunc(a.depdate) AS INTEGER) AS depdate,
       a.i94bir, a.i94visa, a.count, a.dtadfile, a.visapost, a.occup, a.entdepa, a.entdepd,
       a.entdepu, a.matflag, a.biryear, a.dtaddto, a.gender, a.insnum, a.airline, a.admnum,
       a.fltno, a.visatype,
       cit.value AS i94cit_value, res.value AS i94res_value, port.value AS i94port_value,
       mode.value AS i94mode_value, addr.value AS i94addr_value, visa.value AS i94visa_value,
       split_part(port.value, ', ', 1) AS application_city,
       split_part(port.value, ', ', -1) AS application_state
FROM arrivals a
JOIN lookups cit ON cit.lookup = 'i94cit_res' AND TRY_CAST(cit.code AS DOUBLE) = a.i94cit
JOIN lookups res ON res.lookup = 'i94cit_res' AND TRY_CAST(res.code AS DOUBLE) = a.i94res
JOIN lookups port ON port.lookup = 'i94port' AND port.code = a.i94port
JOIN lookups mode ON mode.lookup = 'i94mode' AND TRY_CAST(mode.code AS DOUBLE) = a.i94mode
JOIN lookups addr ON addr.lookup = 'i94addr' AND addr.code = a.i94addr
JOIN lookups visa ON visa.lookup = 'i94visa' AND TRY_CAST(visa.code AS DOUBLE) = a.i94visa
