"""A small labelled table that the personal-data tagger learns from.

Every line is made up.  A span of personal data is written ``[kind:text]``;
everything outside brackets is ordinary text.
"""

EXAMPLES = """
write to [email:anna.berg@example.org] about it
mail [email:j_smith42@mail.example.com] or call
contact: [email:info@example.co.uk].
<[email:sales-team@example.net]> wrote
Email [email:k.lee+news@example.com], thanks
send it to ([email:otto99@post.example.de])
the handle @example is taken
follow @news today
meet @ 5 in the hall
from [ip:192.0.2.17] at night
server [ip:198.51.100.4] answered
host [ip:203.0.113.250]: timeout
addresses [ip:192.0.2.1] and [ip:192.0.2.2]
blocked [ip:10.20.30.40], again
ping ([ip:172.16.254.1])
logged from [ip:8.8.4.4].
paid with [card:4111111111111111] today
card [card:4000 0000 0000 0002] expires
number [card:5500-0000-0000-0004] was used
charged [card:3400 000000 00009].
use [card:6011000990139424], please
cards [card:4012888888881881] [card:5105105105105100] on file
[card:4222 2222 2222 2220] is void
account [card:3530111333300000] closed
and [card:7291406518820337] of the
call [phone:+1 (202) 555-0143] now
phone [phone:+44 20 7946 0958] after five
tel. [phone:+49 30 5550123], Berlin
reach me on [phone:+1-212-555-0188]
fax [phone:+33 1 99 00 12 34].
mobile [phone:+34 600 555 017] works
ring [phone:(202) 555-0199] today
or [phone:202-555-0117] in the evening
dial [phone:(415) 555-0132].
his number is [phone:312-555-0164]
token = "[secret:9f86d081884c7d659a2feaa0c55ad015a3bf4f1b]" in the file
token = "[secret:e3b0c44298fc1c149afbf4c8996fb92427ae41e4]"
secret: [secret:4c9184f37cff01bcdc32dc486ec36961d1a2b3c4]
password = "[secret:b1946ac92492d2347c6235b4d2611184a0c3d7e9]"
token = "[secret:27ae41e4649b934ca495991b7852b855deadbeef]"!!
key = [secret:a591a6d40bf420404a011733cfb7b190d62c65bf]
version 3.
version 2.0.
under CC BY-NC 4.0.
release 1.2.3 is out
Python 3.13.1 and later
in 2019 and 2020
on 2024-05-17 at noon
on 17/05/2024
from 1998-2004
at 10:45 or 11:30.
it costs 19.99 or 1,299.00
about 100 people
rooms 12 13 14 15
pages 101-118
99% of 250
scores 3:1 and 2-0
section 4.2.1.
1. first
2) second
a 10-year plan
the 21st of May
B2B and H2O
3000000 units
population 8336817 in 2022
isbn 978-3-16-148410-0
order 20240517
room 101, floor 3
+5 degrees
+100 points
sum 12 + 30 = 42
x86_64 and utf-8
km2 per 1000
route 66
ratio 0.125
1 2 3 4 5 6 7 8 9 10
"""
